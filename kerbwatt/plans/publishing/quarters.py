"""Partition fact tables by quarter so that each quarter can be read or reloaded independently."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from kerbwatt.registry import job
from kerbwatt.runtime import run_concurrently
from kerbwatt.sources.tables import WAREHOUSE_NAMES, read_table
from kerbwatt.sources.warehouse import Warehouse

MAIN_MEASURES = {"charger_counts": "all_chargers", "vehicle_counts": "vehicles"}
SORT_COLUMNS = ("quarter", "region_ons", "fuel_type")


def store_by_quarter(
    warehouse: Warehouse, table_name: str, facts: DataFrame
) -> DataFrame:
    """Overwrite the whole table, partitioned by quarter, and return the stored table."""
    return warehouse.replace(table_name, _rebalance_and_sort(facts), "quarter")


def overwrite_quarter_partitions(
    warehouse: Warehouse, table_name: str, facts: DataFrame
) -> DataFrame:
    """Overwrite only the quarter partitions in ``facts``, and return the full stored table."""
    return warehouse.replace_partitions(
        table_name, _rebalance_and_sort(facts), "quarter"
    )


def _rebalance_and_sort(facts: DataFrame) -> DataFrame:
    # Unlike repartitioning by quarter, rebalancing splits a large quarter over many tasks.
    sort_columns = [column for column in SORT_COLUMNS if column in facts.columns]
    return facts.hint("rebalance", "quarter").sortWithinPartitions(*sort_columns)


@job
def partition_facts_by_quarter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write chargers and vehicles by quarter, reload the latest, and summarize each partition."""
    warehouse = Warehouse(spark, target)

    def write_and_summarize(source: str, measure: str) -> DataFrame:
        table_name = WAREHOUSE_NAMES[source]
        facts = read_table(spark, data_dir, source)
        store_by_quarter(warehouse, table_name, facts)
        latest = facts.agg(F.max("quarter").cast("string")).first()[0]
        stored = overwrite_quarter_partitions(
            warehouse, table_name, facts.filter(col("quarter") == latest)
        )
        return stored.groupBy(lit(table_name).alias("table_name"), "quarter").agg(
            count("*").alias("row_count"),
            count_distinct("region_ons").alias("region_count"),
            F.sum(measure).alias("measure_sum"),
        )

    tasks = [
        partial(write_and_summarize, source, measure)
        for source, measure in MAIN_MEASURES.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))
