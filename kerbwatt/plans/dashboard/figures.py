"""Aggregate published rows, possibly duplicate or conflicting, to one per region and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbwatt.functions.dates import quarter_end, quarter_start
from kerbwatt.functions.numbers import is_finite
from kerbwatt.sources.tables import read_table

REGION_QUARTER = ["region_ons", "quarter"]


def quarterly_chargers(chargers: DataFrame) -> DataFrame:
    """Return the maximum non-negative count as ``chargers``, per region and quarter start date."""
    valid_counts = chargers.dropna(subset=REGION_QUARTER).filter("all_chargers >= 0")
    return valid_counts.groupBy(
        "region_ons", quarter_start("quarter").alias("quarter")
    ).agg(F.max("all_chargers").alias("chargers"))


def quarterly_vehicles(vehicles: DataFrame) -> DataFrame:
    """Sum ``vehicles`` across all fuel types, per region and quarter end date."""
    return vehicles.groupBy("region_ons", quarter_end("quarter").alias("quarter")).agg(
        F.sum("vehicles").alias("vehicles")
    )


def published_rates(rates: DataFrame) -> DataFrame:
    """Return the maximum finite, non-negative ``all_chargers`` per region and date as ``rate``."""
    valid_rates = rates.filter(is_finite("all_chargers") & (col("all_chargers") >= 0))
    keyed_rates = valid_rates.dropna(subset=REGION_QUARTER)
    return keyed_rates.groupBy(*REGION_QUARTER).agg(F.max("all_chargers").alias("rate"))


def published_pairs(chargers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each region's own ``vehicles`` and ``chargers`` for calendar quarters that have both.

    Uses a union and a single aggregation, so it also works on two independently arriving streams.
    """
    combined = vehicles.selectExpr(
        *REGION_QUARTER, "vehicles", "NULL AS chargers"
    ).union(chargers.selectExpr(*REGION_QUARTER, "NULL", "all_chargers"))
    return (
        combined.dropna(subset=REGION_QUARTER)
        .groupBy("region_ons", quarter_end("quarter").alias("quarter"))
        .agg(F.sum("vehicles").alias("vehicles"), F.max("chargers").alias("chargers"))
        .filter("vehicles IS NOT NULL AND chargers IS NOT NULL")
    )


def read_published_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the charger and vehicle count tables and apply ``published_pairs``."""
    chargers = read_table(spark, data_dir, "charger_counts")
    return published_pairs(chargers, read_table(spark, data_dir, "vehicle_counts"))


def read_published_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the charger rates table and apply ``published_rates``."""
    return published_rates(read_table(spark, data_dir, "charger_rates"))
