"""Totals at every hierarchy level, rolled up from atomic rows to avoid double counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
)

from kerbwatt.functions.numbers import ratio
from kerbwatt.operators.atomize import atomize, roll_up, roll_up_atomic
from kerbwatt.operators.levels import flatten_names, level_columns
from kerbwatt.plans.dashboard.figures import REGION_QUARTER
from kerbwatt.plans.hierarchy.models import (
    LEVELS,
    filter_atomic_vehicles,
    compute_lookup_closure,
    build_drilldown_paths,
)
from kerbwatt.registry import job
from kerbwatt.runtime import run_concurrently, stage
from kerbwatt.sources.tables import read_table


def aggregate_direct_chargers(chargers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum and count each region's own charger rows per quarter, along with any ``extra_aggs``."""
    return (
        chargers.dropna(subset=REGION_QUARTER)
        .groupBy(*REGION_QUARTER)
        .agg(
            F.sum("all_chargers").alias("all_chargers"),
            F.sum("fast_chargers").alias("fast_chargers"),
            count("*").alias("atomic_rows"),
            count_if(isnull("all_chargers")).alias("withheld_rows"),
            *extra_aggs,
        )
    )


def roll_up_chargers(chargers: DataFrame, closure: DataFrame) -> DataFrame:
    """Roll up charger counts through the region hierarchy, per quarter."""
    return roll_up(
        atomize(aggregate_direct_chargers(chargers), closure), closure, ["quarter"]
    )


def roll_up_vehicles(vehicles: DataFrame, closure: DataFrame) -> DataFrame:
    """Roll up vehicle counts through the region hierarchy, per quarter and fuel type."""
    group_keys = ["quarter", "fuel_type"]
    is_undated = isnull("quarter")
    atomic_vehicles = filter_atomic_vehicles(vehicles, closure).withColumn(
        "atomic_rows", lit(1)
    )
    totals = roll_up_atomic(atomic_vehicles, closure, group_keys)
    if vehicles.filter(is_undated).isEmpty():
        return totals
    # Rows with a null quarter are atomic at every level, so they are summed with descendant rows.
    return totals.unionByName(
        roll_up(atomic_vehicles.filter(is_undated), closure, group_keys)
    )


def build_drilldown_nodes(lookup: DataFrame) -> DataFrame:
    """Map each region to the distinct drill-down nodes on any of its hierarchy paths."""
    prefixes = expr("transform(names, (name, index) -> slice(names, 1, index + 1))")
    nodes = build_drilldown_paths(lookup).select(
        "region_ons", explode(prefixes).alias("names")
    )
    return flatten_names(nodes, LEVELS).distinct()


def compute_level_totals(
    chargers: DataFrame, nodes: DataFrame, closure: DataFrame
) -> DataFrame:
    """Sum chargers per quarter for each node from ``build_drilldown_nodes``."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("all_chargers", "fast_chargers", "atomic_rows")
    ]
    return (
        atomize(aggregate_direct_chargers(chargers), closure)
        .join(nodes, "region_ons")
        .groupBy("quarter", "depth", *level_columns(LEVELS))
        .agg(*sum_exprs)
    )


def compute_network_growth(totals: DataFrame) -> DataFrame:
    """Compare each region's first and latest non-null charger totals."""
    return (
        totals.filter("all_chargers IS NOT NULL")
        .groupBy("region_ons")
        .agg(
            F.min("quarter").alias("first_quarter"),
            F.max("quarter").alias("latest_quarter"),
            min_by("all_chargers", "quarter").alias("first_chargers"),
            max_by("all_chargers", "quarter").alias("latest_chargers"),
        )
        .withColumn("added", expr("latest_chargers - first_chargers"))
        .withColumn("growth_factor", ratio("latest_chargers", "first_chargers"))
    )


@job
def chargers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charger totals at every level, from national to local."""
    return roll_up_chargers(
        read_table(spark, data_dir, "charger_counts"),
        compute_lookup_closure(spark, data_dir),
    )


@job
def vehicles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plug-in vehicle totals by fuel type at every level, from national to local."""
    return roll_up_vehicles(
        read_table(spark, data_dir, "vehicle_counts"),
        compute_lookup_closure(spark, data_dir),
    )


@job
def level_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charger subtotals for every node of the six named drill-down levels."""
    chargers = read_table(spark, data_dir, "charger_counts")
    lookup = read_table(spark, data_dir, "region_lookup")
    nodes, closure = run_concurrently(
        spark,
        lambda: stage(build_drilldown_nodes(lookup)),
        lambda: compute_lookup_closure(spark, data_dir),
    )
    return compute_level_totals(chargers, nodes, closure)


@job
def charger_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's charger network growth between its first and latest totals."""
    return compute_network_growth(chargers_rollup(spark, data_dir))
