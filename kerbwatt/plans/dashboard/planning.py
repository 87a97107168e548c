"""Local planning metrics: peer region comparisons and charger shortfalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from kerbwatt.functions.dates import quarter_end
from kerbwatt.operators.atomize import atomize, roll_up
from kerbwatt.operators.closure import PAIR_COLUMNS
from kerbwatt.operators.ranking import with_neighbours
from kerbwatt.plans.dashboard.figures import (
    REGION_QUARTER,
    quarterly_chargers,
    quarterly_vehicles,
    read_published_pairs,
)
from kerbwatt.plans.hierarchy.models import compute_lookup_closure
from kerbwatt.registry import job
from kerbwatt.runtime import run_concurrently
from kerbwatt.sources.tables import read_table

# The usual planning guideline: one public charger for every ten plug-in vehicles.
TARGET_VEHICLES_PER_CHARGER = 10


def find_nearest_peers(paired_counts: DataFrame) -> DataFrame:
    """Match each region to the region with the closest vehicle count in the same quarter.

    When sorted by vehicle count and region code, a nearest peer is always in an adjacent row,
    which avoids a pairwise comparison. Ties go to the preceding row.
    """
    following_is_closer = expr(
        "following.vehicles - vehicles < vehicles - preceding.vehicles"
    )
    peer = coalesce(
        when(following_is_closer, col("following")), "preceding", "following"
    )
    return (
        with_neighbours(
            paired_counts.filter("chargers >= 0"),
            ["quarter"],
            ["vehicles", "region_ons", "chargers"],
        )
        .withColumn("peer", peer)
        .filter("peer IS NOT NULL")
        .selectExpr(
            *paired_counts.columns,
            "peer.region_ons AS peer_ons",
            "peer.vehicles AS peer_vehicles",
            "peer.chargers AS peer_chargers",
            "chargers - peer.chargers AS charger_lead",
        )
    )


def flag_nested_peers(peers: DataFrame, closure: DataFrame) -> DataFrame:
    """Add ``is_nested``, true when one region contains the other and so is not a valid peer."""
    symmetric_pairs = (
        closure.select(*PAIR_COLUMNS)
        .union(closure.select(*reversed(PAIR_COLUMNS)))
        .distinct()
    )
    nested_pairs = symmetric_pairs.toDF("region_ons", "peer_ons").withColumn(
        "is_nested", lit(True)
    )
    joined = peers.join(nested_pairs, ["region_ons", "peer_ons"], "left")
    return joined.select(*peers.columns, isnotnull("is_nested").alias("is_nested"))


def compute_charger_shortfalls(
    chargers: DataFrame,
    vehicles: DataFrame,
    closure: DataFrame,
    target_ratio: int = TARGET_VEHICLES_PER_CHARGER,
) -> DataFrame:
    """Compute the additional chargers needed to reach one per ``target_ratio`` vehicles.

    Shortfalls are computed per atomic vehicle area and then rolled up, so a surplus in one area
    cannot offset a shortfall in another. Areas without a valid charger count cannot be assessed.
    They are counted in ``areas_unknown`` and ``vehicles_unassessed``, and make
    ``chargers_needed`` a lower bound.
    """
    charger_counts = quarterly_chargers(chargers).withColumn(
        "quarter", quarter_end("quarter")
    )
    atomic_vehicles = atomize(quarterly_vehicles(vehicles), closure)
    shortfall = greatest(ceil(col("vehicles") / target_ratio) - col("chargers"), lit(0))
    area_metrics = atomic_vehicles.join(charger_counts, REGION_QUARTER, "left").select(
        *REGION_QUARTER,
        lit(1).alias("areas"),
        (shortfall > 0).cast("int").alias("areas_short"),
        expr("int(chargers IS NULL) AS areas_unknown"),
        expr("nvl2(chargers, vehicles, 0) AS vehicles_assessed"),
        expr("nvl2(chargers, 0, vehicles) AS vehicles_unassessed"),
        "chargers",
        shortfall.alias("chargers_needed"),
    )
    return roll_up(area_metrics, closure, ["quarter"])


@job
def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's charger count with that of the region closest in fleet size."""
    peers, closure = run_concurrently(
        spark,
        lambda: find_nearest_peers(read_published_pairs(spark, data_dir)),
        lambda: compute_lookup_closure(spark, data_dir),
    )
    return flag_nested_peers(peers, closure)


@job
def charger_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chargers that each region must add for all its areas to meet the guideline."""
    return compute_charger_shortfalls(
        read_table(spark, data_dir, "charger_counts"),
        read_table(spark, data_dir, "vehicle_counts"),
        compute_lookup_closure(spark, data_dir),
    )
