"""Time series trends in each region's own published counts.

Each window partition has one row per calendar quarter for a single region, so its size is bounded
by the number of quarters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    when,
)

from kerbwatt.functions.dates import quarter_end, quarter_number
from kerbwatt.functions.numbers import ratio
from kerbwatt.plans.dashboard.figures import (
    REGION_QUARTER,
    quarterly_chargers,
    quarterly_vehicles,
)
from kerbwatt.registry import job
from kerbwatt.sources.tables import read_table

# Five consecutive quarterly counts span a full year.
STALL_QUARTERS = 5
# Effective date of the publisher's narrower definition of a fast charger.
FAST_REDEFINITION_DATE = "2023-10-01"


def add_quarter_number(df: DataFrame) -> DataFrame:
    """Add ``quarter_no`` to a DataFrame with one row per region and calendar quarter."""
    return df.withColumn("quarter_no", quarter_number("quarter"))


def value_at_quarter_offset(col_name: str, offset: int) -> Column:
    """Return a region's ``col_name`` value exactly ``offset`` quarters from the current row.

    Requires ``quarter_no`` from ``add_quarter_number``. Unlike ``lag``, this returns null for a
    missing quarter instead of skipping over the gap.
    """
    region_window = Window.partitionBy("region_ons").orderBy("quarter_no")
    return F.max(col_name).over(region_window.rangeBetween(offset, offset))


def compute_adoption_changes(vehicles: DataFrame) -> DataFrame:
    """Compute quarter-on-quarter and year-on-year changes in vehicle counts."""
    return (
        add_quarter_number(quarterly_vehicles(vehicles))
        .withColumn("quarter_ago", value_at_quarter_offset("vehicles", -1))
        .withColumn("year_ago", value_at_quarter_offset("vehicles", -4))
        .withColumn("year_change", expr("vehicles - year_ago"))
        .select(
            *REGION_QUARTER,
            "vehicles",
            expr("vehicles - quarter_ago AS quarter_change"),
            "year_change",
            ratio("year_change", "year_ago").alias("year_growth"),
        )
    )


def find_stalled_periods(
    chargers: DataFrame, min_quarters: int = STALL_QUARTERS
) -> DataFrame:
    """Find runs of at least ``min_quarters`` consecutive quarters with no increase in chargers."""
    region_window = Window.partitionBy("region_ons")
    continues_run = coalesce(
        col("chargers") <= value_at_quarter_offset("chargers", -1), lit(False)
    )
    return (
        add_quarter_number(quarterly_chargers(chargers))
        .withColumn("starts_run", ~continues_run)
        .withColumn(
            "run", count_if("starts_run").over(region_window.orderBy("quarter_no"))
        )
        .withColumn("is_latest", col("quarter") == F.max("quarter").over(region_window))
        .groupBy("region_ons", "run")
        .agg(
            F.min("quarter").alias("start_quarter"),
            F.max("quarter").alias("end_quarter"),
            count("*").cast("int").alias("quarters"),
            F.max("chargers").alias("start_chargers"),
            F.min("chargers").alias("end_chargers"),
            bool_or("is_latest").alias("ongoing"),
        )
        .filter(col("quarters") >= min_quarters)
        .drop("run")
    )


def compare_fast_share_across_redefinition(
    chargers: DataFrame, cutoff_date: str = FAST_REDEFINITION_DATE
) -> DataFrame:
    """Compare each region's last fast share before ``cutoff_date`` with its first on or after."""
    valid_counts = chargers.dropna(subset=REGION_QUARTER).filter(
        "all_chargers > 0 AND fast_chargers BETWEEN 0 AND all_chargers"
    )
    days_since_cutoff = datediff("quarter", lit(cutoff_date))
    candidate = struct(
        (-F.abs(days_since_cutoff)).alias("nearness"),
        "all_chargers",
        "fast_chargers",
        "quarter",
    )
    return (
        valid_counts.groupBy("region_ons")
        .agg(
            F.max(when(days_since_cutoff < 0, candidate)).alias("old"),
            F.max(when(days_since_cutoff >= 0, candidate)).alias("new"),
        )
        .filter("old IS NOT NULL AND new IS NOT NULL")
        .selectExpr(
            "region_ons",
            "old.quarter AS before_quarter",
            "new.quarter AS after_quarter",
            "old.fast_chargers AS fast_before",
            "new.fast_chargers AS fast_after",
            "old.fast_chargers / old.all_chargers AS share_before",
            "new.fast_chargers / new.all_chargers AS share_after",
        )
        .withColumn("share_change", expr("share_after - share_before"))
    )


def get_latest_reported_quarters(chargers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each region's latest quarter with charger data, with vehicle data and with both."""
    reported_chargers = chargers.filter("all_chargers IS NOT NULL")
    reports = reported_chargers.selectExpr(
        *REGION_QUARTER, "true AS of_chargers"
    ).union(vehicles.selectExpr(*REGION_QUARTER, "false"))
    latest_cols = [
        "last_charger_quarter",
        "last_vehicle_quarter",
        "last_common_quarter",
    ]
    lag = quarter_number("last_charger_quarter") - quarter_number(
        "last_vehicle_quarter"
    )
    return (
        reports.dropna()
        .groupBy("region_ons", quarter_end("quarter").alias("quarter"))
        .agg(
            expr("any(of_chargers) AS chargers"),
            expr("any(NOT of_chargers) AS vehicles"),
        )
        .groupBy("region_ons")
        .agg(
            expr("max(quarter) FILTER (WHERE chargers) AS last_charger_quarter"),
            expr("max(quarter) FILTER (WHERE vehicles) AS last_vehicle_quarter"),
            expr(
                "max(quarter) FILTER (WHERE chargers AND vehicles) AS last_common_quarter"
            ),
            expr("count_if(chargers AND vehicles) AS common_quarters"),
        )
        .select(
            "region_ons", *latest_cols, lag.alias("lag_quarters"), "common_quarters"
        )
    )


@job
def vehicle_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the quarterly and yearly change in each region's plug-in vehicles."""
    return compute_adoption_changes(read_table(spark, data_dir, "vehicle_counts"))


@job
def rollout_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of a year or more with no increase in a region's charger count."""
    return find_stalled_periods(read_table(spark, data_dir, "charger_counts"))


@job
def fast_definition_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the break in each region's fast-charger series when the definition was narrowed."""
    return compare_fast_share_across_redefinition(
        read_table(spark, data_dir, "charger_counts")
    )


@job
def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many quarters each region's vehicle data lags behind its charger data."""
    chargers = read_table(spark, data_dir, "charger_counts")
    return get_latest_reported_quarters(
        chargers, read_table(spark, data_dir, "vehicle_counts")
    )
