"""The six fact tables, built from the sheets of any number of workbooks.

Every table keeps the workbook's ``path``, because each release restates all history.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    get,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from kerbwatt.functions.numbers import coerce_number, round_half_even
from kerbwatt.functions.text import capitalize, strip_brackets, strip_trailing_note
from kerbwatt.operators.joins import with_proportion
from kerbwatt.operators.sheets import ValidatedSheets, Layout, Sheets, unpivot
from kerbwatt.plans.loading import layouts
from kerbwatt.registry import job
from kerbwatt.runtime import run_concurrently
from kerbwatt.sources.tables import read_table
from kerbwatt.sources.warehouse import Warehouse

FactBuilder = Callable[[ValidatedSheets], DataFrame]


class Correction(NamedTuple):
    """An override for a published fast-charger count."""

    name_contains: str
    quarter: str
    fast_chargers: float


# Overrides for published figures that are known to be wrong.
CORRECTIONS = (Correction("Portsmouth", "2023-04-01", 7.0),)

# Category names for the speed and location sheets, mapped by position from the third column.
FIRST_CATEGORY_COLUMN = 3
SPEED_BANDS = ("Slow", "Fast", "Rapid", "Ultra rapid")
LOCATION_KINDS = ("on street", "destination", "en-route", "other")
# Short names for the main area types in the rural/urban sheet.
AREA_TYPES = {
    "Total charging devices in rural areas": "Rural",
    "Total charging devices in urban areas": "Urban",
    "Unknown classification": "Unknown",
}
# Vehicle sheet sentinel values for unknown regions and subtotals, and the earliest date to load.
UNKNOWN_REGION = "[z]"
TOTAL = "Total"
VEHICLE_DIMENSIONS = ("body_type", "fuel_type", "keepership")
FIRST_VEHICLE_DATE = "2019-10-01"


def chargers(checked: ValidatedSheets) -> DataFrame:
    """Return all, fast and other charger counts by region and quarter, correcting known errors."""
    figures = _join_all_and_fast_figures(
        checked, layouts.ALL_CHARGERS, layouts.FAST_CHARGERS
    )
    for name, quarter, count in CORRECTIONS:
        is_match = (col("period") == quarter) & col("twin_region_name").contains(name)
        corrected = when(is_match, count).otherwise(col("twin_figure"))
        figures = figures.withColumn("twin_figure", corrected)
    return _with_other_chargers(figures, lambda count: count)


def chargers_per_100k(checked: ValidatedSheets) -> DataFrame:
    """Return the published rates of all, fast and other chargers, rounded to two decimal places."""
    figures = _join_all_and_fast_figures(checked, layouts.ALL_RATES, layouts.FAST_RATES)
    return _with_other_chargers(figures, lambda rate: round_half_even(rate, 2))


def _join_all_and_fast_figures(
    checked: ValidatedSheets, every: Layout, fast: Layout
) -> DataFrame:
    """Join each all-charger ``figure`` to the matching fast-charger value as ``twin_figure``."""
    records = checked.paired_records(every, fast, "region_ons")
    cleaned = records.withColumn("region_name", strip_trailing_note("region_name"))
    fast_figure = coerce_number(expr("twin_values[twin_col_no]"))
    return unpivot(cleaned).withColumn("twin_figure", fast_figure)


def _with_other_chargers(
    figures: DataFrame, round_fn: Callable[[Column], Column]
) -> DataFrame:
    measures = figures.select(
        "path",
        "region_ons",
        "region_name",
        col("period").alias("quarter"),
        round_fn(col("figure")).alias("all_chargers"),
        round_fn(col("twin_figure")).alias("fast_chargers"),
    )
    return measures.withColumn(
        "other_chargers", round_fn(expr("all_chargers - fast_chargers"))
    )


def speed_counts(checked: ValidatedSheets) -> DataFrame:
    """Return charger counts by date and speed band."""
    last_col = lit(FIRST_CATEGORY_COLUMN + len(SPEED_BANDS) - 1)
    return _extract_category_counts(
        checked.records(layouts.SPEEDS), "speed", SPEED_BANDS, last_col
    )


def location_counts(checked: ValidatedSheets) -> DataFrame:
    """Return charger counts by date and location type.

    The sheet's last column is assumed to be the total and is excluded. If a notes column follows
    the total, the total is kept as a category.
    """
    records = checked.records(layouts.LOCATIONS)
    return _extract_category_counts(
        records, "location", (*LOCATION_KINDS, "total"), col("last_column") - 1
    )


def _extract_category_counts(
    records: DataFrame, category_column: str, names: tuple[str, ...], last_col: Column
) -> DataFrame:
    def build_category_struct(col_no: Column, index: Column) -> Column:
        name = coalesce(get(lit(list(names)), index), element_at("header", col_no))
        return struct(col_no.alias("col_no"), name.alias(category_column))

    columns = transform(
        sequence(lit(FIRST_CATEGORY_COLUMN), last_col), build_category_struct
    )
    counts = unpivot(records, columns)
    return counts.selectExpr(
        "path", "period AS date", category_column, "figure AS chargers"
    )


def extract_area_classes(checked: ValidatedSheets) -> DataFrame:
    """Return the rural/urban sheet's rows except the last, which is a total or a footnote."""
    return (
        checked.records(layouts.URBAN_RURAL)
        .filter("row_no < last_row")
        .withColumn("area_type", strip_brackets("area_type"))
        .replace(AREA_TYPES, subset="area_type")
    )


def area_counts(checked: ValidatedSheets) -> DataFrame:
    """Return charger counts by date and area type, including both subtotal and detail rows."""
    counts = unpivot(extract_area_classes(checked))
    return counts.selectExpr(
        "path", "period AS date", "area_type", "figure AS chargers"
    )


def _with_shares(builder: FactBuilder) -> FactBuilder:
    """Wrap a fact builder to add each row's proportion of the total for its workbook and date."""
    return lambda checked: with_proportion(
        builder(checked), ["path", "date"], "chargers"
    )


def extract_vehicle_details(checked: ValidatedSheets) -> DataFrame:
    """Return the vehicle sheet's rows with a known region and fuel type, excluding subtotals.

    Case is normalized after filtering, so a fuel type spelt ``TOTAL`` is kept.
    """
    records = checked.records(layouts.VEHICLES)
    details = records.filter(
        (col("region_ons") != UNKNOWN_REGION) & isnotnull("fuel_type")
    )
    for dimension in VEHICLE_DIMENSIONS:
        details = details.filter(~col(dimension).eqNullSafe(TOTAL))
    return details.withColumns(
        {name: capitalize(name) for name in ("fuel_type", "keepership")}
    )


def unpivot_vehicle_details(details: DataFrame) -> DataFrame:
    """Unpivot the quarters from ``FIRST_VEHICLE_DATE`` on, treating suppressed counts as zero."""
    figures = unpivot(details).filter(col("period") >= FIRST_VEHICLE_DATE)
    return figures.selectExpr(
        "*", "period AS quarter", "coalesce(figure, 0) AS vehicles"
    )


def ev_registrations(checked: ValidatedSheets) -> DataFrame:
    """Return plug-in vehicles by region, quarter and fuel, summed over body type and keepership."""
    return (
        unpivot_vehicle_details(extract_vehicle_details(checked))
        .groupBy("path", "region_ons", "quarter", "fuel_type")
        .agg(F.sum("vehicles").alias("vehicles"))
    )


class FactTable(NamedTuple):
    """A fact table's builder function, source sheets and schema."""

    build: FactBuilder
    sheets: tuple[Layout, ...]
    schema: str


_REGIONAL_SCHEMA = (
    "path string, region_ons string, region_name string, quarter date,"
    " all_chargers double, fast_chargers double, other_chargers double"
)
FACT_TABLES = {
    "chargers": FactTable(
        chargers, (layouts.ALL_CHARGERS, layouts.FAST_CHARGERS), _REGIONAL_SCHEMA
    ),
    "chargers_per_100k": FactTable(
        chargers_per_100k, (layouts.ALL_RATES, layouts.FAST_RATES), _REGIONAL_SCHEMA
    ),
    "devices_speeds": FactTable(
        _with_shares(speed_counts),
        (layouts.SPEEDS,),
        "path string, date date, speed string, chargers double, proportion double",
    ),
    "devices_locations": FactTable(
        _with_shares(location_counts),
        (layouts.LOCATIONS,),
        "path string, date date, location string, chargers double, proportion double",
    ),
    "urban_rural": FactTable(
        _with_shares(area_counts),
        (layouts.URBAN_RURAL,),
        "path string, date date, area_type string, chargers double, proportion double",
    ),
    "ev_registrations": FactTable(
        ev_registrations,
        (layouts.VEHICLES,),
        "path string, region_ons string, quarter date, fuel_type string, vehicles double",
    ),
}


def check_cells(cells: DataFrame, *tables: str) -> ValidatedSheets:
    """Validate only the sheets in ``cells`` that the given fact tables require."""
    required = [layout for table in tables for layout in FACT_TABLES[table].sheets]
    sheets = Sheets.gather(
        cells.filter(col("sheet").isin([layout.sheet for layout in required]))
    )
    return ValidatedSheets(sheets, required)


def build_fact_table(cells: DataFrame, table: str) -> DataFrame:
    """Build one fact table from the workbooks in ``cells`` that pass its validation."""
    return FACT_TABLES[table].build(check_cells(cells, table))


def check_archive(spark: SparkSession, data_dir: str, *tables: str) -> ValidatedSheets:
    """Validate the archived workbooks with ``check_cells``."""
    return check_cells(read_table(spark, data_dir, "sheet_cells"), *tables)


def build_archived_facts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Build one fact table from the archived workbooks, without storing it."""
    return build_fact_table(read_table(spark, data_dir, "sheet_cells"), table)


def _load(
    spark: SparkSession, data_dir: str, target: str | None, table: str
) -> DataFrame:
    cells = read_table(spark, data_dir, "sheet_cells")
    checked = check_cells(cells, table)
    warehouse = Warehouse(spark, target)

    def write_quarantine() -> None:
        errors = checked.faults().unionByName(checked.absences(cells))
        warehouse.replace(f"{table}_quarantine", errors)

    def write_facts() -> DataFrame:
        return warehouse.replace(table, FACT_TABLES[table].build(checked))

    return run_concurrently(spark, write_facts, write_quarantine)[0]


@job
def load_chargers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``chargers`` with archived counts by region, quarantining invalid workbooks."""
    return _load(spark, data_dir, target, "chargers")


@job
def load_chargers_per_100k(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``chargers_per_100k`` with archived rates, quarantining invalid workbooks."""
    return _load(spark, data_dir, target, "chargers_per_100k")


@job
def load_devices_speeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``devices_speeds`` with archived counts by speed, quarantining invalid workbooks."""
    return _load(spark, data_dir, target, "devices_speeds")


@job
def load_devices_locations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``devices_locations`` with archived location data, quarantining invalid workbooks."""
    return _load(spark, data_dir, target, "devices_locations")


@job
def load_urban_rural(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``urban_rural`` with archived counts by area type, quarantining invalid workbooks."""
    return _load(spark, data_dir, target, "urban_rural")


@job
def load_ev_registrations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``ev_registrations`` with archived vehicle counts, quarantining invalid workbooks."""
    return _load(spark, data_dir, target, "ev_registrations")
