"""Chargers per 100,000 people. Rates are non-additive: compared and inherited, but never summed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, bit_or, expr

from kerbwatt.functions.date_sets import date_block, contains_date
from kerbwatt.operators.atomize import atomize, expand_to_ancestors, reported_dates
from kerbwatt.operators.closure import strict_pairs
from kerbwatt.operators.joins import join_skewed
from kerbwatt.operators.ranking import gini, median, value_positions
from kerbwatt.plans.dashboard.figures import REGION_QUARTER, read_published_rates
from kerbwatt.plans.hierarchy.models import compute_lookup_closure
from kerbwatt.registry import job
from kerbwatt.runtime import checkpoint
from kerbwatt.sources.tables import read_table


def rank_regions(rates: DataFrame) -> DataFrame:
    """Rank all regions on each date, and compare with their rank three months earlier."""
    ranked = checkpoint(
        rates.join(
            value_positions(rates, ["quarter"], "rate"), ["quarter", "rate"]
        ).selectExpr(
            *REGION_QUARTER,
            "rate",
            "above + 1 AS rank",
            "below / (below + ties + above) AS share_below",
        )
    )
    previous_ranks = ranked.selectExpr(
        "region_ons", "quarter AS before", "rank AS earlier_rank"
    )
    return (
        ranked.withColumn("before", add_months("quarter", -3))
        .join(previous_ranks, ["region_ons", "before"], "left")
        .selectExpr(*ranked.columns, "earlier_rank - rank AS places_gained")
    )


def rank_among_siblings(rates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rank regions by rate within each parent and quarter, excluding single-region groups."""
    group_cols = ["parent_ons", "quarter"]
    children = lookup.select("parent_ons", "region_ons").filter(
        "region_ons <> parent_ons"
    )
    child_rates = children.distinct().join(rates, "region_ons")
    positions = value_positions(child_rates, group_cols, "rate").filter(
        "below + ties + above > 1"
    )
    medians = positions.groupBy(*group_cols).agg(median("rate").alias("family_median"))
    parent_rates = rates.selectExpr(
        "region_ons AS parent_ons", "quarter", "rate AS parent_rate"
    )
    benchmarks = medians.join(parent_rates, group_cols, "left")
    return join_skewed(
        child_rates.join(positions, [*group_cols, "rate"]), benchmarks, group_cols
    ).selectExpr(
        "parent_ons",
        *REGION_QUARTER,
        "rate",
        "below + ties + above AS family_size",
        "above + 1 AS family_rank",
        "family_median",
        "parent_rate",
    )


def rate_disparity(rates: DataFrame, closure: DataFrame) -> DataFrame:
    """Summarize the distribution of the finest-level rates among each region's descendants."""
    local_rates = expand_to_ancestors(atomize(rates, closure), strict_pairs(closure))
    return (
        value_positions(local_rates, REGION_QUARTER, "rate")
        .groupBy(*REGION_QUARTER)
        .agg(
            F.sum("ties").alias("areas"),
            F.min("rate").alias("min_rate"),
            median("rate").alias("median_rate"),
            F.max("rate").alias("max_rate"),
            gini("rate").alias("gini"),
        )
        .filter("areas > 1")
    )


def nearest_ancestor_rates(rates: DataFrame, closure: DataFrame) -> DataFrame:
    """Return each region's rate per date, falling back to the nearest ancestor that has one.

    The source ancestor for each date is resolved on date bitmasks first, so only the rates that
    are actually inherited get joined. Each window partition holds the ancestors of one region.
    """
    nearer_ancestors_window = (
        Window.partitionBy("region_ons", "block")
        .orderBy("distance", "source_ons")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resolved_sources = (
        closure.dropna()
        .selectExpr(
            "descendant_ons AS region_ons", "ancestor_ons AS source_ons", "distance"
        )
        .join(
            reported_dates(rates).withColumnRenamed("region_ons", "source_ons"),
            "source_ons",
        )
        .withColumn("taken", bit_or("dates").over(nearer_ancestors_window))
        .withColumn("supplied", expr("dates & ~nvl(taken, 0)"))
        .filter("supplied <> 0")
    )
    source_rates = rates.withColumnRenamed("region_ons", "source_ons")
    return (
        resolved_sources.join(
            source_rates.withColumn("block", date_block("quarter")),
            ["source_ons", "block"],
        )
        .filter(contains_date("supplied", "quarter"))
        .select(*REGION_QUARTER, "source_ons", "distance", "rate")
    )


@job
def charger_density_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions by chargers per 100,000 people in each quarter."""
    return rank_regions(read_published_rates(spark, data_dir))


@job
def sibling_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's charger density with the other regions under the same parent."""
    lookup = read_table(spark, data_dir, "region_lookup")
    return rank_among_siblings(read_published_rates(spark, data_dir), lookup)


@job
def regional_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inequality in charger density among the local areas of each larger region."""
    return rate_disparity(
        read_published_rates(spark, data_dir), compute_lookup_closure(spark, data_dir)
    )


@job
def inherit_charger_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing rates in the density map from each region's nearest ancestor with a rate."""
    return nearest_ancestor_rates(
        read_published_rates(spark, data_dir), compute_lookup_closure(spark, data_dir)
    )
