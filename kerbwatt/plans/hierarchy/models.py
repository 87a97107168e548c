"""The four models that let a dashboard drill through a ragged hierarchy without double counting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.operators.atomize import atomize
from kerbwatt.operators.closure import PAIR_COLUMNS, transitive_closure
from kerbwatt.operators.levels import counted_name_paths, flatten_names, name_paths
from kerbwatt.registry import job
from kerbwatt.sources.tables import read_table, require_tables
from kerbwatt.sources.warehouse import Warehouse

# Root region and number of levels in the drill-down.
ROOT_NAME = "United Kingdom"
LEVELS = 6

MODEL_MEASURES = {
    "region_closure": "NULL",
    "filtered_hierarchy": "depth",
    "chargers_atomic": "all_chargers",
    "evs_atomic": "vehicles",
}


def build_drilldown_paths(lookup: DataFrame) -> DataFrame:
    """Return distinct level table rows with their path (``names``) and row count (``copies``)."""
    return counted_name_paths(lookup, ROOT_NAME, LEVELS)


def build_level_table(lookup: DataFrame) -> DataFrame:
    """Return the drill-down paths with their depth and one column per level."""
    return flatten_names(name_paths(lookup, ROOT_NAME, LEVELS), LEVELS)


def atomic_chargers(chargers: DataFrame, closure: DataFrame) -> DataFrame:
    """Keep charger rows whose region has no descendant reporting in the same quarter."""
    counts = chargers.select("region_ons", "quarter", "all_chargers", "fast_chargers")
    return atomize(counts, closure)


def filter_atomic_vehicles(vehicles: DataFrame, closure: DataFrame) -> DataFrame:
    """Keep vehicle rows whose region has no descendant reporting any fuel in the same quarter."""
    counts = vehicles.select("region_ons", "quarter", "fuel_type", "vehicles")
    # Each row of covered dates spans years of data for all fuel types, so that side is small.
    # A shuffle hash join avoids sorting the vehicle rows.
    return atomize(counts, closure, join_hint="shuffle_hash")


def build_model_tables(
    lookup: DataFrame, chargers: DataFrame, vehicles: DataFrame, closure: DataFrame
) -> dict[str, DataFrame]:
    """Return the four model DataFrames, keyed by table name."""
    return {
        "region_closure": closure.select(*PAIR_COLUMNS),
        "filtered_hierarchy": build_level_table(lookup),
        "chargers_atomic": atomic_chargers(chargers, closure),
        "evs_atomic": filter_atomic_vehicles(vehicles, closure),
    }


def store_models(
    warehouse: Warehouse,
    lookup: DataFrame,
    chargers: DataFrame,
    vehicles: DataFrame,
    closure: DataFrame,
) -> dict[str, DataFrame]:
    """Rebuild the four model tables using the lookup's closure and return the stored tables."""
    return warehouse.replace_all(
        build_model_tables(lookup, chargers, vehicles, closure)
    )


def compute_lookup_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure, with distances, of the region lookup in ``data_dir``."""
    return transitive_closure(read_table(spark, data_dir, "region_lookup"))


@job
def region_closure(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``region_closure`` with all ancestor-descendant pairs of region codes."""
    pairs = compute_lookup_closure(spark, data_dir).select(*PAIR_COLUMNS)
    return Warehouse(spark, target).replace("region_closure", pairs)


@job
def filtered_hierarchy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``filtered_hierarchy`` with each region's depth and level names for drill-down."""
    levels = build_level_table(read_table(spark, data_dir, "region_lookup"))
    return Warehouse(spark, target).replace("filtered_hierarchy", levels)


@job
def chargers_atomic(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``chargers_atomic`` with the lowest-grain charger rows, which are safe to sum."""
    atomic_df = atomic_chargers(
        read_table(spark, data_dir, "charger_counts"),
        compute_lookup_closure(spark, data_dir),
    )
    return Warehouse(spark, target).replace("chargers_atomic", atomic_df)


@job
def evs_atomic(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``evs_atomic`` with the lowest-grain vehicle rows, which are safe to sum."""
    atomic_df = filter_atomic_vehicles(
        read_table(spark, data_dir, "vehicle_counts"),
        compute_lookup_closure(spark, data_dir),
    )
    return Warehouse(spark, target).replace("evs_atomic", atomic_df)


@job
def build_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild all four models from the stored source tables, without loading any workbook."""
    source_names = ("region_lookup", "charger_counts", "vehicle_counts")
    require_tables(spark, data_dir, *source_names)
    sources = [read_table(spark, data_dir, name) for name in source_names]
    models = store_models(
        Warehouse(spark, target), *sources, compute_lookup_closure(spark, data_dir)
    )
    return reduce(
        DataFrame.union, [_summarize_model(name, df) for name, df in models.items()]
    )


def _summarize_model(model_name: str, df: DataFrame) -> DataFrame:
    region_column = "region_ons" if "region_ons" in df.columns else "descendant_ons"
    return df.selectExpr(
        f"'{model_name}' AS model",
        "count(*) AS row_count",
        f"count(DISTINCT {region_column}) AS region_count",
        f"try_cast(sum({MODEL_MEASURES[model_name]}) AS bigint) AS measure_sum",
    )
