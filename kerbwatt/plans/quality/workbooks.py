"""Check archived workbooks for validation failures, data lost on load and inconsistencies."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

from kerbwatt.functions.numbers import DECIMAL_LITERAL, coerce_number
from kerbwatt.functions.text import strip_brackets, strip_trailing_note
from kerbwatt.operators.joins import (
    join_many_to_many,
    join_null_safe,
    join_skewed,
    with_group_aggregates,
)
from kerbwatt.operators.sheets import (
    ValidatedSheets,
    Layout,
    Sheets,
    per_sheet,
    unpivot,
)
from kerbwatt.plans.loading import layouts
from kerbwatt.plans.loading.facts import (
    AREA_TYPES,
    LOCATION_KINDS,
    SPEED_BANDS,
    TOTAL,
    UNKNOWN_REGION,
    VEHICLE_DIMENSIONS,
    area_counts,
    check_archive,
    location_counts,
    speed_counts,
)
from kerbwatt.registry import job
from kerbwatt.runtime import checkpoint, stage
from kerbwatt.sources.opendocument import LAST_POSITION
from kerbwatt.sources.tables import read_table
from kerbwatt.sources.warehouse import Warehouse

# Range of measure columns in the speed and location sheets; later columns are totals or notes.
CATEGORY_COLUMNS = (3, 6)
# Published totals are integers, so differences up to this size are not mismatches.
TOTAL_TOLERANCE = 0.5
# Three breakdowns of the same chargers, as loader -> (category column, category values).
BREAKDOWNS = {
    speed_counts: ("speed", SPEED_BANDS),
    location_counts: ("location", LOCATION_KINDS),
    area_counts: ("area_type", tuple(AREA_TYPES.values())),
}
# The breakdowns are compiled separately, so their sums may differ by this fraction.
BREAKDOWN_TOLERANCE = 0.01
NOTE_REFERENCE_PATTERN = r"(?i)\[note\s*([0-9]{1,9})\]"


def count_non_numeric_cells(cells: DataFrame) -> DataFrame:
    """Count the measure cells that do not parse as numbers, per sheet and ``marker``.

    A marker is the cell text with each run of digits replaced by ``9``. Cells are selected by
    position only, so workbooks that a loader would reject are included. A cell missing from an
    existing row counts as empty.
    """
    text = coalesce("value", lit(""))
    marker = when(~text.rlike(DECIMAL_LITERAL), regexp_replace(text, "[0-9]+", "9"))
    present_cells = cells.filter(_is_figure_cell()).select(
        "path", "sheet", marker, lit(1)
    )
    counts = checkpoint(
        _count_omitted_cells(cells)
        .union(present_cells)
        .groupBy("sheet", "marker")
        .agg(F.sum("cells").alias("cells"), count_distinct("path").alias("workbooks"))
    )
    return (
        with_group_aggregates(counts, ["sheet"], F.sum("cells").alias("all_cells"))
        .filter("marker IS NOT NULL")
        .selectExpr(*counts.columns, "cells / all_cells AS share")
    )


def _figure_column_range(layout: Layout) -> tuple[int, int]:
    if layout in (layouts.SPEEDS, layouts.LOCATIONS):
        return CATEGORY_COLUMNS
    return len(layout.labels) + 1, LAST_POSITION


def _is_figure_cell() -> Column:
    return reduce(
        or_,
        [
            layout.is_body() & col("col_no").between(*_figure_column_range(layout))
            for layout in layouts.LAYOUTS
        ],
    )


def _count_omitted_cells(cells: DataFrame) -> DataFrame:
    """Count the measure cells missing from each sheet's rows, up to the sheet's last column."""
    is_body = reduce(or_, [layout.is_body() for layout in layouts.LAYOUTS])
    column_range = per_sheet(
        layouts.LAYOUTS, lambda layout: lit(list(_figure_column_range(layout)))
    )
    width = least(column_range[1], "last_column") - column_range[0] + 1
    return (
        cells.filter(col("sheet").isin([layout.sheet for layout in layouts.LAYOUTS]))
        .groupBy("path", "sheet")
        .agg(
            F.max("col_no").alias("last_column"),
            count_distinct(when(is_body, col("row_no"))).alias("rows"),
            count_if(_is_figure_cell()).alias("listed"),
        )
        .withColumn("cells", col("rows") * width - col("listed"))
        .filter("cells > 0")
        .select("path", "sheet", lit("").alias("marker"), "cells")
    )


def extract_note_references(cells: DataFrame) -> DataFrame:
    """Return one row per cell and referenced ``note``, with the cleaned text as ``subject``."""
    notes = regexp_extract_all("value", lit(NOTE_REFERENCE_PATTERN), 1).cast(
        "array<int>"
    )
    return cells.filter(col("value").contains("[")).select(
        "path",
        "sheet",
        "row_no",
        "col_no",
        explode(array_distinct(notes)).alias("note"),
        strip_brackets("value").alias("subject"),
    )


def find_name_mismatches(validated: ValidatedSheets) -> DataFrame:
    """Find codes named differently in the all- and fast-charger sheets, or present in only one."""

    def get_region_names(layout: Layout, suffix: str) -> DataFrame:
        name = strip_trailing_note("region_name").alias(f"name_{suffix}")
        records = validated.records(layout).filter("region_ons IS NOT NULL")
        return stage(
            records.select(*join_keys, name, lit(True).alias(f"in_{suffix}")).distinct()
        )

    join_keys = ["path", "region_ons"]
    all_names = get_region_names(layouts.ALL_CHARGERS, "all")
    fast_names = get_region_names(layouts.FAST_CHARGERS, "fast")
    only_fast = join_skewed(
        fast_names, all_names.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    problem = expr(
        "CASE WHEN in_fast IS NULL THEN 'only_all' WHEN in_all IS NULL THEN 'only_fast'"
        " WHEN NOT name_all <=> name_fast THEN 'name_differs' END"
    )
    return (
        join_many_to_many(all_names, fast_names, join_keys, "name_all", "left")
        .unionByName(only_fast, allowMissingColumns=True)
        .select("path", "region_ons", "name_all", "name_fast", problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )


def find_total_mismatches(validated: ValidatedSheets) -> DataFrame:
    """Find cells in the vehicle sheet's total rows that differ from the sum of their detail rows.

    Detail rows are pre-aggregated by grouping set and then joined to the total rows. Joining total
    rows directly to detail rows would grow quadratically with duplicate rows.
    """
    records = validated.records(layouts.VEHICLES).filter(
        col("region_ons") != UNKNOWN_REGION
    )
    # Lowercase everything except an exact TOTAL, so that no dimension value can collide with it.
    normalized_dimensions = {
        name: when(col(name) == TOTAL, TOTAL).otherwise(lower(name))
        for name in VEHICLE_DIMENSIONS
    }
    rows = records.withColumns(normalized_dimensions)
    is_total = reduce(or_, [col(name).eqNullSafe(TOTAL) for name in VEHICLE_DIMENSIONS])
    totals = rows.filter(is_total)
    details = rows.filter(~is_total)

    group_keys = ["path", "region_ons", *VEHICLE_DIMENSIONS]
    dimension_levels = [
        (col(name), lit(TOTAL).alias(name)) for name in VEHICLE_DIMENSIONS
    ]
    _, *grouping_sets = [
        struct(*combination) for combination in product(*dimension_levels)
    ]
    expanded = details.select(
        "path", "region_ons", "values", inline(array(*grouping_sets))
    )
    detail_sums = (
        join_null_safe(
            expanded, totals.select(*group_keys).distinct(), group_keys, "left_semi"
        )
        .select(*group_keys, explode("values").alias("col_no", "text"))
        .filter(col("col_no") > len(layouts.VEHICLES.labels))
        .groupBy(*group_keys, "col_no")
        .agg(F.sum(coerce_number("text")).alias("detail_sum"))
    )
    return (
        join_null_safe(unpivot(totals), detail_sums, [*group_keys, "col_no"], "left")
        .selectExpr(
            "path",
            "row_no",
            "col_no",
            "region_ons",
            "period AS quarter",
            "figure AS published",
            "coalesce(detail_sum, 0) AS detail_sum",
        )
        .filter(expr("abs(published - detail_sum)") > TOTAL_TOLERANCE)
    )


def find_breakdown_mismatches(validated: ValidatedSheets) -> DataFrame:
    """Find dates where a workbook's speed, location and area type totals differ beyond tolerance.

    A breakdown with a withheld, missing or duplicate category has a null total and is not compared.
    """
    breakdowns = [
        load_counts(validated)
        .filter(col(category).isin(*values))
        .selectExpr(
            "path",
            "date",
            f"'{category}' AS category",
            f"{category} AS part",
            "chargers",
        )
        for load_counts, (category, values) in BREAKDOWNS.items()
    ]

    def sum_if_complete(category: str, values: tuple[str, ...]) -> Column:
        count = when(col("category") == category, col("chargers"))
        return when(F.count(count) == len(values), F.sum(count)).alias(f"by_{category}")

    sum_columns = [f"by_{category}" for category, _ in BREAKDOWNS.values()]
    return (
        reduce(DataFrame.union, breakdowns)
        .groupBy("path", "date", "category", "part")
        .agg(expr("if(count(*) = 1, max(chargers), NULL) AS chargers"))
        .groupBy("path", "date")
        .agg(
            *[
                sum_if_complete(category, values)
                for category, values in BREAKDOWNS.values()
            ]
        )
        .withColumn("gap", greatest(*sum_columns) - least(*sum_columns))
        .filter(col("gap") > F.abs(greatest(*sum_columns)) * BREAKDOWN_TOLERANCE)
    )


@job
def validate_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate every sheet of every workbook, and write the failures to ``workbook_faults``."""
    sheets = Sheets.from_cells(read_table(spark, data_dir, "sheet_cells"))
    validated = ValidatedSheets(sheets, layouts.LAYOUTS)
    Warehouse(spark, target).replace("workbook_faults", validated.faults())
    return validated.report.select("path", "sheet", "status", "last_row", "last_column")


@job
def suppression_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suppression markers and other non-numeric values that are loaded as nulls."""
    return count_non_numeric_cells(read_table(spark, data_dir, "sheet_cells"))


@job
def footnote_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List regions, periods and categories with footnote references, which are stripped on load."""
    return extract_note_references(read_table(spark, data_dir, "sheet_cells"))


@job
def region_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the all-charger and fast-charger sheets have the same region codes and names."""
    return find_name_mismatches(check_archive(spark, data_dir, "chargers"))


@job
def published_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vehicle sheet's total rows with the detail rows that are loaded instead."""
    return find_total_mismatches(check_archive(spark, data_dir, "ev_registrations"))


@job
def breakdown_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that charger totals agree across a workbook's speed, location and area type sheets."""
    tables = "devices_speeds", "devices_locations", "urban_rural"
    return find_breakdown_mismatches(check_archive(spark, data_dir, *tables))
