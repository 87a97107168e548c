"""Recover rejected workbooks by normalizing their invalid sheets to the expected layout.

Repaired sheets go through the standard validation and loaders. Anything that cannot be parsed
is left unchanged, so that the workbook is rejected again rather than loaded incorrectly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    date_format,
    expr,
    get,
    lit,
    months_between,
    nullif,
    size,
    transform,
    when,
    year,
    zip_with,
)

from kerbwatt.functions.dates import guess_period
from kerbwatt.functions.text import strip_brackets
from kerbwatt.operators.joins import join_skewed
from kerbwatt.operators.sheets import (
    SHEET_KEYS,
    ValidatedSheets,
    Layout,
    PeriodRows,
    Sheets,
    per_sheet,
)
from kerbwatt.plans.loading.facts import FACT_TABLES
from kerbwatt.plans.loading.layouts import LAYOUTS, VEHICLES
from kerbwatt.registry import job
from kerbwatt.runtime import repartition_across_cores, stage
from kerbwatt.sources.tables import read_table
from kerbwatt.sources.warehouse import Warehouse

# Regex patterns that match each label column even if its header has been renamed.
LABEL_PATTERNS = {
    "region_ons": r"code\b",
    "region_name": r"name\b|geography",
    "year": r"^\s*year",
    "month": r"^\s*month",
    "area_type": r"class|area\W*type",
    "units": r"^\s*unit",
    "body_type": r"body",
    "fuel_type": r"fuel",
    "keepership": r"keeper",
    "sort_order": r"sort",
}
# Matches headers that give a relative period, such as "Latest quarter", instead of a date.
RELATIVE_PERIOD_PATTERN = (
    r"(?i)\A(latest|current|newest)( (period|quarter|month|figures?))?( ?\(.*\))?\z"
)
# The range of years that the layouts' two-digit year format can represent.
TWO_DIGIT_YEAR_RANGE = (1969, 2068)
MEASURES = ("all_chargers", "fast_chargers", "chargers", "vehicles")
CATEGORIES = ("speed", "location", "area_type", "fuel_type")


def repair(rows: DataFrame, report: DataFrame) -> tuple[Sheets, DataFrame]:
    """Repair the invalid sheets listed in ``report`` and pass the valid ones through.

    Returns the sheets and a repair log with columns ``path, sheet, fault, repair``.
    """
    plan = stage(_plan_header_repairs(rows, report.drop("header")))
    extents = plan.selectExpr(
        *SHEET_KEYS, "last_row + shift AS last_row", "size(header) AS last_column"
    )
    headers = plan.selectExpr(
        *SHEET_KEYS,
        "found_row + shift AS row_no",
        "map_from_arrays(sequence(1, size(header)), header) AS values",
        "if(status = 'ok', date_columns, NULL) AS date_columns",
    )
    body_rows = (
        join_skewed(
            rows,
            plan.select(*SHEET_KEYS, "status", "found_row", "shift", "header"),
            SHEET_KEYS,
        )
        .filter("row_no > found_row")
        .withColumn("row_no", expr("row_no + shift"))
    )
    repaired = headers.unionByName(
        _normalize_row_dates(body_rows).select(*headers.columns)
    )
    repair_log = plan.filter("status <> 'ok'").selectExpr(
        *SHEET_KEYS, "status AS fault", "repair"
    )
    return Sheets(stage(repaired), extents), repair_log


def _plan_header_repairs(rows: DataFrame, report: DataFrame) -> DataFrame:
    """Compute each sheet's ``found_row``, ``shift`` to the expected row and new ``header``."""
    expected_row = per_sheet(LAYOUTS, lambda layout: lit(layout.header_row))
    sheets = report.withColumn("usual_row", expected_row)
    is_header = when(
        expr("status = 'bad_header'"), per_sheet(LAYOUTS, _resembles_header)
    )
    detected_headers = (
        join_skewed(rows, sheets, SHEET_KEYS)
        .filter(is_header.otherwise(expr("row_no = usual_row")))
        .groupBy(*SHEET_KEYS)
        .agg(
            expr(
                "min_by(struct(row_no AS found_row, values, date_columns), row_no) AS found"
            )
        )
        .select(*SHEET_KEYS, "found.*")
    )
    is_missing = expr("status = 'missing_sheet'")
    header = (
        when(expr("status = 'ok'"), col("printed"))
        .when(is_missing, per_sheet(LAYOUTS, _placeholder_header))
        .otherwise(per_sheet(LAYOUTS, _normalize_header))
    )
    rename_notes = expr(
        "zip_with(printed, header, (old, new) ->"
        " if(old <=> new, NULL, concat('read \"', nvl(old, ''), '\" as \"', new, '\"')))"
    )
    shift_note = expr(
        "if(shift = 0, NULL, concat('found the header in row ', found_row))"
    )
    summary = coalesce(
        nullif(concat_ws("; ", shift_note, rename_notes), lit("")), lit("reread dates")
    )
    return (
        repartition_across_cores(
            sheets.join(detected_headers, SHEET_KEYS, "left"), "path"
        )
        .withColumns(
            {
                "found_row": expr("nvl(found_row, 0)"),
                "shift": expr("usual_row - nvl(found_row, 0)"),
                "printed": expr(
                    "transform(sequence(1, last_column), col_no -> values[col_no])"
                ),
            }
        )
        .withColumn(
            "named",
            transform("printed", lambda text: guess_period(strip_brackets(text))),
        )
        .withColumn("dated", transform("printed", _infer_column_period))
        .withColumn("header", header)
        .withColumn("repair", when(is_missing, "taken as empty").otherwise(summary))
        .select(
            *SHEET_KEYS,
            "status",
            "last_row",
            "found_row",
            "shift",
            "header",
            "date_columns",
            "repair",
        )
    )


def _matches_label(text: Column, label: str) -> Column:
    return text.rlike(f"(?im){LABEL_PATTERNS[label]}")


def _resembles_header(layout: Layout) -> Column:
    """Check whether a row matches every label and, unlike a title, has more cells than labels."""
    cell_values = expr("array_compact(map_values(values))")
    is_header = size(cell_values) > len(layout.labels)
    for label in layout.labels:
        is_header &= _matches_label(array_join(cell_values, "\n"), label)
    return is_header


def _infer_column_period(text: Column, index: Column) -> Column:
    """Return a header's parsed period or, for ``Latest``, extrapolate it from adjacent columns."""

    def extrapolate(direction: int) -> Column:
        near = get("named", index + direction)
        far = get("named", index + 2 * direction)
        return add_months(near, months_between(near, far).cast("int"))

    is_relative = strip_brackets(text).rlike(RELATIVE_PERIOD_PATTERN)
    inferred_period = when(is_relative, coalesce(extrapolate(-1), extrapolate(1)))
    return coalesce(get("named", index), inferred_period)


def _normalize_header(layout: Layout) -> Column:
    """Normalize a header row's labels and periods to the format the layout expects.

    A header that would duplicate another column's period is likely misparsed, so is left unchanged.
    """
    period_format = "yyyy 'Q'Q" if layout is VEHICLES else "MMM-yy"

    def normalize_cell(text: Column, period: Column) -> Column:
        labels = [
            when(_matches_label(text, label), expected)
            for label, expected in layout.labels.items()
        ]
        if isinstance(layout, PeriodRows):
            return coalesce(*labels, text)
        valid_text = when(layout.period(text, lit(False)).isNotNull(), text)
        is_unique = size(array_remove("dated", period)) == size("dated") - 1
        is_safe = is_unique & year(period).between(*TWO_DIGIT_YEAR_RANGE)
        return coalesce(
            valid_text, when(is_safe, date_format(period, period_format)), *labels, text
        )

    return zip_with("printed", "dated", normalize_cell)


def _placeholder_header(layout: Layout) -> Column:
    """Build the header of an empty placeholder for a missing sheet."""
    padding = [""] * (layout.label_columns[0] - 1 if layout.label_columns else 0)
    header = [*padding, *layout.labels.values()]
    return lit(header + [""] * (layout.min_columns - len(header)))


def _normalize_row_dates(body_rows: DataFrame) -> DataFrame:
    """Normalize month and year cells, and drop footnotes (rows with no date and no measures)."""
    period_row_sheets = [
        layout.sheet for layout in LAYOUTS if isinstance(layout, PeriodRows)
    ]
    needs_repair = col("sheet").isin(period_row_sheets) & (col("status") != "ok")
    period_text = strip_brackets(
        expr("concat(values[month_column], ' ', values[3 - month_column])")
    )
    normalized_values = expr(
        "transform_values(values, (col_no, text) -> if(day IS NULL OR col_no > 2, text,"
        " date_format(day, if(col_no = month_column, 'MMMM', 'yyyy'))))"
    )
    is_footnote = expr(
        "day IS NULL"
        " AND NOT exists(map_entries(values), cell -> cell.key > 2 AND isnotnull(cell.value))"
    )
    return (
        body_rows.withColumn("month_column", expr("if(header[0] = 'Month', 1, 2)"))
        .withColumn("day", when(needs_repair, guess_period(period_text)))
        .filter(~(needs_repair & is_footnote))
        .withColumn("values", normalized_values)
    )


def _to_long_format(table_name: str, facts: DataFrame) -> DataFrame:
    """Unpivot a fact table to the long format shared by all six fact tables."""

    def first_existing_column(*names: str) -> str:
        return next((name for name in names if name in facts.columns), "string(NULL)")

    measures = ", ".join(
        f"'{name}', {name}" for name in MEASURES if name in facts.columns
    )
    return facts.selectExpr(
        "path",
        f"'{table_name}' AS table_name",
        f"{first_existing_column('region_ons')} AS region_ons",
        f"{first_existing_column(*CATEGORIES)} AS category",
        f"{first_existing_column('quarter', 'date')} AS period",
        f"explode(map({measures})) AS (measure, figure)",
    )


@job
def recover_drifted_layouts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Repair and load the archive's rejected workbooks, and return the recovered values.

    Each fact table is written to ``recovered_<table>``. ``layout_repairs`` logs the repairs made to
    each sheet, and ``recovered_quarantine`` lists the remaining validation failures.
    """
    cells = read_table(spark, data_dir, "sheet_cells")
    rejected = ValidatedSheets(Sheets.from_cells(cells), LAYOUTS).report.filter(
        "NOT accepted"
    )
    paths = rejected.select("path").distinct()
    drifted = Sheets.gather(join_skewed(cells, paths, ["path"], "left_semi"))
    sheets, repair_log = repair(drifted.rows, rejected)
    validated = ValidatedSheets(sheets, LAYOUTS)
    stored = Warehouse(spark, target).replace_all(
        {
            **{
                f"recovered_{name}": table.build(validated)
                for name, table in FACT_TABLES.items()
            },
            "layout_repairs": repair_log,
            "recovered_quarantine": validated.faults(),
        }
    )
    recovered_facts = [
        _to_long_format(name, stored[f"recovered_{name}"]) for name in FACT_TABLES
    ]
    return reduce(DataFrame.union, recovered_facts)
