"""Forecasting and imputation of late or suppressed counts, each evaluated on holdout data.

Both models use medians across all regions, making them robust to data entry errors and leased
fleets. Values are clipped and rounded first, so the exact median is computed from a small
histogram merged across tasks, and the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    exp,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    months_between,
    percentile,
    rint,
    struct,
    transform,
    when,
)

from kerbwatt.functions.dates import quarter_end
from kerbwatt.operators.atomize import covered_dates, roll_up, drop_covered
from kerbwatt.operators.joins import join_null_safe
from kerbwatt.plans.dashboard.figures import REGION_QUARTER, quarterly_vehicles
from kerbwatt.plans.dashboard.totals import aggregate_direct_chargers
from kerbwatt.plans.dashboard.trends import add_quarter_number, value_at_quarter_offset
from kerbwatt.plans.hierarchy.models import compute_lookup_closure
from kerbwatt.registry import job
from kerbwatt.runtime import run_concurrently, stage
from kerbwatt.sources.tables import read_table

# Binning resolution for recent changes, and the sample size at which a pattern gets half weight.
PATTERN_STEPS = 8
PATTERN_PRIOR = 5

HOLDOUT_QUARTER = "2023-01-01"
# Number of observations used on each side of a gap, and the factor by which one may deviate from
# their median before it is an outlier. The margin stops small counts being flagged as outliers.
NEIGHBOUR_COUNT = 3
OUTLIER_FACTOR = 2
OUTLIER_MARGIN = 3


def _usable_count() -> Column:
    """Return ``all_chargers``, or null where a negative value marks it as suppressed."""
    return when(col("all_chargers") >= 0, col("all_chargers"))


def _clip_and_round(value: Column, limit: float) -> Column:
    return rint(least(greatest(value, lit(-limit)), lit(limit)) * 1000) / 1000


def predict_vehicle_counts(vehicles: DataFrame) -> DataFrame:
    """Predict each region's count for the table's latest quarter from earlier quarters only.

    The baseline forecast repeats the last quarterly change. A region's last two changes are
    normalised and binned into a pattern, such as acceleration, a plateau or a dip caused by a
    suppressed count. The baseline is then corrected using that pattern's median past residual.
    """
    lags = {
        f"back{offset}": value_at_quarter_offset("vehicles", -offset)
        for offset in (1, 2, 3)
    }
    features = stage(
        add_quarter_number(quarterly_vehicles(vehicles))
        .withColumns(lags)
        .filter("back1 IS NOT NULL")
        .selectExpr("*", "back1 - back2 AS change", "back2 - back3 AS earlier_change")
        .selectExpr(
            "*", "greatest(abs(nvl(change, back1)), abs(earlier_change), 1) AS size"
        )
        .selectExpr(
            *REGION_QUARTER,
            "back1 AS previous",
            "vehicles AS actual",
            "back1 + nvl(change, 0) AS repeated",
            "size",
            f"int(rint({PATTERN_STEPS} * (change / size))) AS grade",
            f"int(rint({PATTERN_STEPS} * (earlier_change / size))) AS earlier_grade",
        )
    )
    test_quarter = vehicles.agg(quarter_end(F.max("quarter")).cast("string")).first()[0]
    pattern_keys = ["grade", "earlier_grade"]
    median_residual = F.median(
        _clip_and_round(expr("(actual - repeated) / size"), limit=4.0)
    )
    corrections = (
        features.filter(col("quarter") < test_quarter)
        .groupBy(*pattern_keys)
        .agg(
            (median_residual * count("*") / (count("*") + PATTERN_PRIOR)).alias(
                "correction"
            )
        )
    )
    test_set = features.filter(col("quarter") == test_quarter)
    return join_null_safe(test_set, corrections, pattern_keys, "left").selectExpr(
        *REGION_QUARTER,
        "previous",
        "actual",
        "greatest(repeated + size * nvl(correction, 0), 0) AS predicted",
    )


def impute_charger_counts(
    chargers: DataFrame, holdout_quarter: str | None = None
) -> DataFrame:
    """Impute suppressed and ``holdout_quarter`` counts that have an earlier observation.

    Observations around a gap are projected to its date at the median growth rate. Outliers are
    dropped, and the estimate is interpolated between the nearest remaining value on each side.
    """
    is_holdout = col("quarter").eqNullSafe(lit(holdout_quarter).cast("date"))
    observed = when(~is_holdout & isnotnull("actual"), struct("quarter", "actual"))
    region_window = Window.partitionBy("region_ons").orderBy("quarter")

    def get_nearest_observations(window_func: str) -> Column:
        offsets = range(1, NEIGHBOUR_COUNT + 1)
        neighbours = [
            expr(f"{window_func}(known, {offset}) IGNORE NULLS").over(region_window)
            for offset in offsets
        ]
        return array(*neighbours)

    counts = stage(
        chargers.dropna(subset=REGION_QUARTER)
        .groupBy(*REGION_QUARTER)
        .agg(F.max(_usable_count()).alias("actual"))
        .withColumn("known", observed)
        .withColumns(
            {
                "earlier": get_nearest_observations("lag"),
                "later": get_nearest_observations("lead"),
            }
        )
        .selectExpr(
            *REGION_QUARTER,
            "actual",
            "if(known IS NULL, NULL, earlier[0]) AS known_before",
            "if(known IS NULL, earlier, NULL) AS earlier",
            "if(known IS NULL, later, NULL) AS later",
        )
    )
    monthly_growth = _estimate_monthly_growth(counts)

    def project_to_gap_date(observation: Column) -> Column:
        months = months_between("quarter", observation["quarter"])
        factor = exp(least(months * monthly_growth, lit(10.0)))
        return struct(
            (observation["actual"] * factor).alias("value"),
            F.abs(months).alias("months"),
        )

    def is_inlier(neighbour: Column) -> Column:
        ratio_to_median = (neighbour["value"] + OUTLIER_MARGIN) / (
            col("consensus") + OUTLIER_MARGIN
        )
        return ratio_to_median.between(1 / OUTLIER_FACTOR, OUTLIER_FACTOR)

    neighbour_cols = ("earlier", "later")
    return (
        counts.filter("earlier[0] IS NOT NULL")
        .withColumn("carried", expr("earlier[0].actual"))
        .withColumns(
            {
                name: transform(array_compact(name), project_to_gap_date)
                for name in neighbour_cols
            }
        )
        .withColumn("heard", expr("sort_array(concat(earlier.value, later.value))"))
        .withColumn("consensus", expr("heard[int((size(heard) - 1) / 2)]"))
        .withColumns(
            {name: get(F.filter(name, is_inlier), 0) for name in neighbour_cols}
        )
        .selectExpr(
            *REGION_QUARTER,
            "carried",
            "actual",
            "coalesce(try_divide(earlier.value * later.months + later.value * earlier.months,"
            " earlier.months + later.months), earlier.value, later.value) AS estimate",
        )
    )


def _estimate_monthly_growth(counts: DataFrame) -> float:
    """Estimate the size-weighted median monthly log growth between consecutive observations."""
    growth_rates = counts.filter("actual > 0 AND known_before.actual > 0").selectExpr(
        "try_divide(ln(actual / known_before.actual),"
        " months_between(quarter, known_before.quarter)) AS growth",
        "ceil(least(actual, known_before.actual, 100)) AS weight",
    )
    median = percentile(_clip_and_round(col("growth"), limit=0.5), 0.5, col("weight"))
    return growth_rates.dropna().agg(median).first()[0] or 0.0


def roll_up_with_estimates(
    chargers: DataFrame, estimates: DataFrame, closure: DataFrame
) -> DataFrame:
    """Roll up ``reported`` and ``estimated`` charger counts from the atomic rows.

    An estimate is used when all of a region's counts for a date are null or negative, the same
    condition that triggers imputation. ``unfilled_areas`` counts the gaps with no estimate, which
    leave the total understated.
    """
    cleaned = chargers.withColumn("all_chargers", _usable_count())
    direct_totals = aggregate_direct_chargers(cleaned).join(
        estimates, REGION_QUARTER, "left"
    )
    metrics = direct_totals.selectExpr(
        *REGION_QUARTER,
        "nvl(all_chargers, 0) AS reported",
        "if(all_chargers IS NULL, nvl(estimate, 0), 0) AS estimated",
        "int(all_chargers IS NULL AND estimate IS NOT NULL) AS filled_areas",
        "int(all_chargers IS NULL AND estimate IS NULL) AS unfilled_areas",
    )
    atomic_metrics = drop_covered(metrics, covered_dates(chargers, closure))
    return roll_up(atomic_metrics, closure, ["quarter"]).withColumn(
        "chargers", expr("reported + estimated")
    )


@job
def vehicle_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each region's one-quarter-ahead vehicle forecast on the latest quarter."""
    return predict_vehicle_counts(read_table(spark, data_dir, "vehicle_counts"))


@job
def impute_suppressed_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed charger counts, holding out one quarter for validation."""
    return impute_charger_counts(
        read_table(spark, data_dir, "charger_counts"), HOLDOUT_QUARTER
    )


@job
def completed_charger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charger totals at every level, using imputed values for suppressed counts."""
    chargers = read_table(spark, data_dir, "charger_counts")
    estimates, closure = run_concurrently(
        spark,
        lambda: impute_charger_counts(chargers),
        lambda: compute_lookup_closure(spark, data_dir),
    )
    return roll_up_with_estimates(chargers, estimates, closure)
