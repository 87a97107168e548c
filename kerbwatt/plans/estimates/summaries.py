"""Cross-region summaries: provision quantiles, reporting coverage and adoption clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    year,
)

from kerbwatt.operators.atomize import expand_to_ancestors
from kerbwatt.operators.closure import strict_pairs
from kerbwatt.operators.kmeans import kmeans
from kerbwatt.plans.dashboard.figures import REGION_QUARTER, read_published_pairs
from kerbwatt.plans.hierarchy.models import compute_lookup_closure
from kerbwatt.registry import job
from kerbwatt.sources.tables import read_table

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000
ADOPTER_TYPES = 4


def compute_ratio_quantiles(paired_counts: DataFrame) -> DataFrame:
    """Approximate each quarter's vehicles-per-charger percentiles using mergeable sketches."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        expr("vehicles / chargers"), fractions, SKETCH_ACCURACY
    )
    ratio_by_percentile = map_from_arrays(lit(list(PERCENTILES)), "ratios")
    return (
        paired_counts.filter("chargers > 0")
        .groupBy("quarter")
        .agg(count("*").alias("regions"), quantiles.alias("ratios"))
        .select(
            "quarter",
            "regions",
            explode(ratio_by_percentile).alias("percentile", "ratio"),
        )
        .select("quarter", "percentile", "regions", "ratio")
    )


def reporting_areas(chargers: DataFrame, closure: DataFrame) -> DataFrame:
    """Count each region's distinct descendant areas that reported a charger count, per year.

    Areas are deduplicated before expanding to their ancestors and closure pairs are unique, so a
    plain count is exact here, and cheaper than an approximate distinct count.
    """
    reported_chargers = chargers.dropna(subset=[*REGION_QUARTER, "all_chargers"])
    area_years = reported_chargers.select(
        "region_ons", year("quarter").alias("year")
    ).distinct()
    ancestor_rows = expand_to_ancestors(area_years, strict_pairs(closure))
    return ancestor_rows.groupBy("region_ons", "year").agg(
        count("*").alias("reporting_areas")
    )


def build_adoption_curves(vehicles: DataFrame) -> DataFrame:
    """Build a peak-normalised adoption ``curve`` for each region with data on every date."""
    num_dates = vehicles.agg(count_distinct("quarter")).first()[0]
    return (
        vehicles.groupBy(*REGION_QUARTER)
        .agg(F.sum("vehicles").alias("vehicles"))
        .groupBy("region_ons")
        .agg(
            expr(
                "sort_array(collect_list(struct(quarter, vehicles))).vehicles AS figures"
            ),
            F.max("vehicles").alias("peak_vehicles"),
        )
        .filter((size("figures") == num_dates) & (col("peak_vehicles") > 0))
        .selectExpr(
            "region_ons",
            "peak_vehicles",
            "transform(figures, figure -> figure / peak_vehicles) AS curve",
        )
    )


@job
def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of vehicles per charger across all regions in each quarter."""
    return compute_ratio_quantiles(read_published_pairs(spark, data_dir))


@job
def approx_reporting_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descendant areas that reported charger data, per region and year."""
    return reporting_areas(
        read_table(spark, data_dir, "charger_counts"),
        compute_lookup_closure(spark, data_dir),
    )


@job
def cluster_adoption_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions by the shape of their vehicle adoption curve, from late to early adopters."""
    curves = build_adoption_curves(read_table(spark, data_dir, "vehicle_counts"))
    clustered = kmeans(curves, "curve", ADOPTER_TYPES)
    return clustered.select("region_ons", "peak_vehicles", "cluster", "distance")
