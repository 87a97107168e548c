"""Validate the stored counts and measure how atomizing affects their totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    median,
    struct,
    when,
)

from kerbwatt.functions.dates import quarter_start
from kerbwatt.functions.numbers import ratio
from kerbwatt.operators.atomize import covered_dates, mark_covered, roll_up
from kerbwatt.operators.closure import strict_pairs
from kerbwatt.operators.joins import join_null_safe
from kerbwatt.plans.dashboard.figures import REGION_QUARTER, read_published_rates
from kerbwatt.plans.dashboard.totals import aggregate_direct_chargers
from kerbwatt.plans.dashboard.trends import add_quarter_number, value_at_quarter_offset
from kerbwatt.plans.hierarchy.models import compute_lookup_closure
from kerbwatt.registry import job
from kerbwatt.runtime import stage
from kerbwatt.sources.tables import read_table
from kerbwatt.sources.warehouse import Warehouse

COUNT_COLUMNS = ("all_chargers", "fast_chargers")
# A spike must exceed the larger adjacent count by at least this factor and this absolute margin.
SPIKE_FACTOR = 3
SPIKE_MARGIN = 10
# No region's population grows or shrinks by this factor within a few years.
POPULATION_FACTOR = 2


def add_failure_reason(chargers: DataFrame) -> DataFrame:
    """Add ``reason``: the first check each charger row fails, or null if the row is valid."""
    conflict_sql = " OR ".join(
        f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in COUNT_COLUMNS
    )
    duplicate_keys = stage(
        chargers.groupBy(*REGION_QUARTER)
        .agg(count("*").alias("copies"), expr(conflict_sql).alias("counts_differ"))
        .filter("copies > 1")
    )
    reason = (
        when(expr("region_ons IS NULL OR quarter IS NULL"), "null_key")
        .when(expr("all_chargers < 0 OR fast_chargers < 0"), "negative")
        .when(expr("fast_chargers > all_chargers"), "fast_exceeds_all")
        .when(col("counts_differ"), "conflicting_key")
        .when(isnotnull("copies"), "repeated_key")
    )
    joined = join_null_safe(chargers, duplicate_keys, REGION_QUARTER, "left")
    return joined.select(*chargers.columns, reason.alias("reason"))


def find_spikes(chargers: DataFrame) -> DataFrame:
    """Find counts far above both adjacent quarters, and suggest the mean of those two quarters."""
    max_counts = [
        expr(f"max({name}) FILTER (WHERE {name} >= 0) AS {name}")
        for name in COUNT_COLUMNS
    ]
    keyed_rows = chargers.dropna(subset=REGION_QUARTER)
    series = keyed_rows.groupBy(
        "region_ons", quarter_start("quarter").alias("quarter")
    ).agg(*max_counts)
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            col(name).alias("reported"),
            value_at_quarter_offset(name, -1).alias("previous_value"),
            value_at_quarter_offset(name, 1).alias("next_value"),
        )
        for name in COUNT_COLUMNS
    ]
    baseline = greatest("previous_value", "next_value")
    return (
        add_quarter_number(series)
        .withColumn("measures", array(*measure_structs))
        .select(*REGION_QUARTER, inline("measures"))
        .dropna()
        .filter(
            col("reported")
            >= greatest(baseline * SPIKE_FACTOR, baseline + SPIKE_MARGIN)
        )
        .withColumn("suggested", expr("(previous_value + next_value) / 2"))
    )


def find_false_zeros(vehicles: DataFrame) -> DataFrame:
    """Find zeros with both an earlier and a later positive count for the same region and fuel.

    ``suggested`` is linearly interpolated between the two. Each window has one row per date.
    """
    window = Window.partitionBy("region_ons", "fuel_type").orderBy("quarter")
    positive_count = "if(vehicles > 0, struct(quarter, vehicles), NULL)"
    elapsed_fraction = (
        "datediff(quarter, last.quarter) / datediff(next.quarter, last.quarter)"
    )
    return (
        vehicles.withColumn(
            "last", expr(f"lag({positive_count}) IGNORE NULLS").over(window)
        )
        .withColumn("next", expr(f"lead({positive_count}) IGNORE NULLS").over(window))
        .filter("vehicles = 0 AND last.quarter < next.quarter")
        .selectExpr(
            *REGION_QUARTER,
            "fuel_type",
            "last.vehicles AS previous_value",
            "next.vehicles AS next_value",
            f"last.vehicles + (next.vehicles - last.vehicles) * ({elapsed_fraction}) AS suggested",
        )
    )


def find_implausible_populations(chargers: DataFrame, rates: DataFrame) -> DataFrame:
    """Find dates where a count and its rate imply a population far from the region's median.

    Unlike spike detection, this also works at the ends of a series and next to gaps.
    ``count_by_rate`` is the expected count if the rate is correct. Each region's window has one
    row per date.
    """
    counts = chargers.groupBy(*REGION_QUARTER).agg(
        F.max("all_chargers").alias("chargers")
    )
    median_population = median("population").over(Window.partitionBy("region_ons"))
    deviation = expr(
        "greatest(population / usual_population, usual_population / population)"
    )
    return (
        counts.join(rates, REGION_QUARTER)
        .filter("chargers > 0 AND rate > 0")
        .withColumn("population", expr("chargers / rate * 100000"))
        .withColumn("usual_population", median_population)
        .filter(deviation > POPULATION_FACTOR)
        .withColumn("count_by_rate", expr("rate * usual_population / 100000"))
    )


def reconcile_published_totals(chargers: DataFrame, closure: DataFrame) -> DataFrame:
    """Compare each published count dropped by atomizing with the rollup that replaces it."""
    totals = aggregate_direct_chargers(
        chargers, F.max("all_chargers").alias("published")
    )
    direct_totals = stage(mark_covered(totals, covered_dates(chargers, closure)))
    atomic = direct_totals.filter("NOT covered").select(
        *REGION_QUARTER, "all_chargers", "withheld_rows"
    )
    status = expr(
        "CASE sign(difference) WHEN 0 THEN 'equal' WHEN -1 THEN 'short' WHEN 1 THEN 'over'"
        " ELSE 'unknown' END"
    )
    return (
        direct_totals.filter("covered")
        .select(*REGION_QUARTER, "published")
        .join(
            roll_up(atomic, strict_pairs(closure), ["quarter"]), REGION_QUARTER, "left"
        )
        .selectExpr(
            *REGION_QUARTER,
            "published",
            "all_chargers AS rolled_up",
            "coalesce(withheld_rows, 0) AS withheld_rows",
            "all_chargers - published AS difference",
        )
        .withColumn("status", status)
    )


def measure_double_counting(
    chargers: DataFrame, vehicles: DataFrame, closure: DataFrame
) -> DataFrame:
    """Compare the sum of all rows with the sum of atomic rows, per source and quarter."""
    group_keys = ["source", "quarter"]
    counts = chargers.selectExpr(
        *REGION_QUARTER, "'chargers' AS source", "all_chargers AS figure"
    )
    counts = counts.union(
        vehicles.selectExpr(*REGION_QUARTER, "'vehicles'", "vehicles")
    )
    dated_counts = counts.filter("quarter IS NOT NULL")
    return (
        mark_covered(
            dated_counts, covered_dates(dated_counts, closure, within=["source"])
        )
        .groupBy(*group_keys, expr("if(covered, region_ons, NULL) AS covered_ons"))
        .agg(count("*").alias("row_count"), expr("coalesce(sum(figure), 0) AS total"))
        .groupBy(*group_keys)
        .agg(
            expr("sum(row_count) AS all_rows"),
            expr("sum(if(covered_ons IS NULL, row_count, 0)) AS atomic_rows"),
            expr("count(covered_ons) AS covered_regions"),
            expr("sum(total) AS plain_sum"),
            expr("sum(if(covered_ons IS NULL, total, 0)) AS atomic_sum"),
        )
        .withColumn("inflation", ratio("plain_sum", "atomic_sum"))
    )


@job
def validate_charger_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split charger rows into accepted and quarantine tables, and return the quarantined rows."""
    validated = add_failure_reason(read_table(spark, data_dir, "charger_counts"))
    outputs = {
        "charger_counts_accepted": validated.filter("reason IS NULL").drop("reason"),
        "charger_counts_quarantine": validated.filter("reason IS NOT NULL"),
    }
    return Warehouse(spark, target).replace_all(outputs)["charger_counts_quarantine"]


@job
def suspected_reporting_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-quarter spikes in the charger counts, and suggest replacement values."""
    return find_spikes(read_table(spark, data_dir, "charger_counts"))


@job
def withheld_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withheld vehicle counts that were loaded as zero, and suggest interpolated values."""
    return find_false_zeros(read_table(spark, data_dir, "vehicle_counts"))


@job
def rate_count_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charger counts that are inconsistent with the published rates per 100,000 people."""
    chargers = read_table(spark, data_dir, "charger_counts")
    return find_implausible_populations(chargers, read_published_rates(spark, data_dir))


@job
def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals rolled up from atomic rows against the published totals."""
    return reconcile_published_totals(
        read_table(spark, data_dir, "charger_counts"),
        compute_lookup_closure(spark, data_dir),
    )


@job
def double_counting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much summing across all hierarchy levels would overcount chargers and vehicles."""
    chargers = read_table(spark, data_dir, "charger_counts")
    vehicles = read_table(spark, data_dir, "vehicle_counts")
    return measure_double_counting(
        chargers, vehicles, compute_lookup_closure(spark, data_dir)
    )
