"""Charger provision relative to vehicle counts.

Charger counts are dated at the start of a quarter. Vehicle counts are dated at its end and are
published later. The two are therefore aligned by calendar quarter, using the vehicle calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kerbwatt.functions.dates import quarter_end, quarter_start
from kerbwatt.functions.numbers import is_finite, ratio
from kerbwatt.operators.atomize import atomize, roll_up
from kerbwatt.operators.joins import join_skewed
from kerbwatt.operators.ranking import top_n_with_ties
from kerbwatt.plans.dashboard.figures import REGION_QUARTER
from kerbwatt.plans.hierarchy.models import compute_lookup_closure
from kerbwatt.registry import job
from kerbwatt.sources.tables import read_table
from kerbwatt.sources.warehouse import Warehouse

TOP_N_RANKS = 10


def align_to_vehicle_quarters(chargers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Filter chargers to quarters with vehicle data and add the quarter end as ``global_date``."""
    vehicle_dates = vehicles.select("quarter").distinct()
    vehicle_quarters = vehicle_dates.select(quarter_end("quarter").alias("global_date"))
    dated_chargers = chargers.filter("quarter IS NOT NULL").select(
        *REGION_QUARTER,
        quarter_end("quarter").alias("global_date"),
        "all_chargers",
        "fast_chargers",
    )
    return join_skewed(dated_chargers, vehicle_quarters, ["global_date"], "left_semi")


def compute_combined_totals(
    chargers: DataFrame, vehicles: DataFrame, closure: DataFrame
) -> DataFrame:
    """Roll up ``vehicles``, ``chargers`` and ``fast_chargers`` per region and calendar quarter.

    Each source is reduced to atomic rows on its own dates, then both are rolled up in one pass.
    """
    combined = vehicles.selectExpr(
        *REGION_QUARTER,
        "true AS of_vehicles",
        "vehicles",
        "NULL AS chargers",
        "NULL AS fast_chargers",
    ).union(
        chargers.selectExpr(
            *REGION_QUARTER, "false", "NULL", "all_chargers", "fast_chargers"
        )
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("vehicles", "chargers", "fast_chargers")
    ]
    direct_totals = (
        combined.dropna(subset=REGION_QUARTER)
        .groupBy(*REGION_QUARTER, "of_vehicles")
        .agg(*sum_exprs)
    )
    atomic_totals = atomize(direct_totals, closure, within=["of_vehicles"]).drop(
        "of_vehicles"
    )
    return roll_up(
        atomic_totals.withColumn("quarter", quarter_end("quarter")),
        closure,
        ["quarter"],
    )


def charger_load(totals: DataFrame) -> DataFrame:
    """Compute vehicles per charger for ``compute_combined_totals`` rows with a vehicle count."""
    load_ratio = ratio("vehicles", "chargers").alias("vehicles_per_charger")
    return totals.filter("vehicles IS NOT NULL").select(
        *REGION_QUARTER, "vehicles", "chargers", load_ratio
    )


def select_top_and_bottom_ratios(
    load_ratios: DataFrame, top_n: int = TOP_N_RANKS
) -> DataFrame:
    """Select the ``highest`` and ``lowest`` positive ratios per quarter, including ties."""
    ratios_by_side = load_ratios.filter("vehicles_per_charger > 0").selectExpr(
        "*", "explode(map('highest', -1, 'lowest', 1)) AS (side, sign)"
    )
    ranked = top_n_with_ties(
        ratios_by_side, ["quarter", "side"], expr("sign * vehicles_per_charger"), top_n
    )
    return ranked.select(
        "quarter",
        "side",
        "region_ons",
        "rank",
        "vehicles",
        "chargers",
        "vehicles_per_charger",
    )


def build_scorecard(
    lookup: DataFrame,
    chargers: DataFrame,
    vehicles: DataFrame,
    rates: DataFrame,
    closure: DataFrame,
) -> DataFrame:
    """Build one row of metrics per lookup region for the latest quarter with vehicle data."""
    # Collect the date as a literal so the quarter filter is pushed down to all three scans.
    global_date = lit(vehicles.agg(F.max("quarter").cast("string")).first()[0]).cast(
        "date"
    )
    in_latest_quarter = col("quarter").between(
        quarter_start(global_date), quarter_end(global_date)
    )
    totals = compute_combined_totals(
        chargers.filter(in_latest_quarter), vehicles.filter(in_latest_quarter), closure
    )
    density = (
        rates.filter(in_latest_quarter & is_finite("all_chargers"))
        .groupBy("region_ons")
        .agg(F.max("all_chargers").alias("chargers_per_100k"))
    )
    return (
        lookup.filter("region_ons IS NOT NULL")
        .groupBy("region_ons")
        .agg(F.min("region_name").alias("region_name"))
        .join(totals, "region_ons", "left")
        .join(density, "region_ons", "left")
        .select(
            "region_ons",
            "region_name",
            global_date.alias("global_date"),
            "vehicles",
            "chargers",
            "fast_chargers",
            ratio("vehicles", "chargers").alias("vehicles_per_charger"),
            ratio("fast_chargers", "chargers").alias("fast_share"),
            "chargers_per_100k",
        )
    )


def _read_count_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("charger_counts", "vehicle_counts")
    ]


@job
def align_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align charger counts to the vehicle calendar so a lagging release leaves no gaps."""
    return align_to_vehicle_quarters(*_read_count_tables(spark, data_dir))


@job
def vehicles_per_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plug-in vehicles per charger for each region and quarter."""
    return charger_load(
        compute_combined_totals(
            *_read_count_tables(spark, data_dir),
            compute_lookup_closure(spark, data_dir),
        )
    )


@job
def rank_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten regions in each quarter by vehicles per charger."""
    return select_top_and_bottom_ratios(vehicles_per_charger(spark, data_dir))


@job
def region_scorecard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``region_scorecard`` with one row of current headline metrics per region."""
    scorecard = build_scorecard(
        read_table(spark, data_dir, "region_lookup"),
        *_read_count_tables(spark, data_dir),
        read_table(spark, data_dir, "charger_rates"),
        compute_lookup_closure(spark, data_dir),
    )
    return Warehouse(spark, target).replace("region_scorecard", scorecard)
