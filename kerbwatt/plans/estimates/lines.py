"""Least-squares linear regressions, using aggregate functions to fit all groups in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    expr,
    log,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from kerbwatt.operators.joins import with_group_aggregates
from kerbwatt.plans.dashboard.figures import quarterly_chargers, read_published_pairs
from kerbwatt.plans.dashboard.trends import add_quarter_number
from kerbwatt.registry import job
from kerbwatt.sources.tables import read_table

FORECAST_QUARTERS = 4
# Results this close to zero are treated as floating-point error.
ZERO_TOLERANCE = 1e-9


def fit_rollout_trends(
    chargers: DataFrame, horizon: int = FORECAST_QUARTERS
) -> DataFrame:
    """Fit a linear trend to each region's charger counts and forecast ``horizon`` quarters ahead.

    Regions with fewer than four observations are excluded.
    """
    # Sum in integers to keep the offset from the mean quarter to the forecast quarter exact.
    offset_from_mean = expr(
        f"((max(quarter_no) + {horizon}) * count(*) - sum(quarter_no)) / count(*)"
    )
    slope = regr_slope("chargers", "quarter_no")
    return (
        add_quarter_number(quarterly_chargers(chargers))
        .groupBy("region_ons")
        .agg(
            count("*").alias("observations"),
            _snap_to_zero(slope).alias("slope"),
            add_months(F.max("quarter"), 3 * horizon).alias("forecast_quarter"),
            _snap_to_zero(avg("chargers") + slope * offset_from_mean).alias("forecast"),
        )
        .filter("observations >= 4")
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def estimate_expected_supply(paired_counts: DataFrame) -> DataFrame:
    """Regress log chargers on log vehicles per quarter and compare actual with fitted counts."""
    log_vehicles = log("vehicles")
    log_chargers = log("chargers")
    fitted = with_group_aggregates(
        paired_counts.filter("vehicles > 0 AND chargers > 0"),
        ["quarter"],
        regr_slope(log_chargers, log_vehicles).alias("elasticity"),
        regr_intercept(log_chargers, log_vehicles).alias("intercept"),
        expr("min(vehicles) < max(vehicles) AS has_line"),
    )
    expected = exp(col("intercept") + col("elasticity") * log_vehicles)
    return (
        fitted.filter("has_line")
        .select(
            *paired_counts.columns, "elasticity", expected.alias("expected_chargers")
        )
        .withColumn("supply_ratio", try_divide("chargers", "expected_chargers"))
    )


@job
def charger_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear rollout trend for each region and forecast its chargers one year ahead."""
    return fit_rollout_trends(read_table(spark, data_dir, "charger_counts"))


@job
def charger_supply_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model how chargers scale with vehicles to identify regions with fewer than expected."""
    return estimate_expected_supply(read_published_pairs(spark, data_dir))
