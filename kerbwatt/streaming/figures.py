"""Streaming jobs over published metrics. Revisions arrive years late, so there is no watermark."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbwatt.functions.numbers import ratio
from kerbwatt.operators.atomize import covered_dates, union_date_sets, drop_covered
from kerbwatt.plans.dashboard.figures import REGION_QUARTER, published_pairs
from kerbwatt.plans.hierarchy.models import compute_lookup_closure
from kerbwatt.registry import job
from kerbwatt.sources.batches import BatchTable, KeyedTable
from kerbwatt.sources.warehouse import Warehouse
from kerbwatt.streaming.runner import (
    process_available_files,
    merge_updates,
    start_stream,
)


class AtomicChargerTable:
    """Charger counts at the finest regional grain, built from rows that arrive in any order.

    Each batch writes tombstones for its rows' ancestor regions in the same quarter, along with
    the rows those tombstones do not cover. Tombstones are permanent and applied on read, so no
    batch needs to read another.
    """

    NAME = "atomic_chargers"
    ADDED, WITHDRAWN = f"{NAME}_added", f"{NAME}_withdrawn"
    SCHEMA = (
        "region_ons string, quarter date, all_chargers bigint, fast_chargers bigint"
    )
    WITHDRAWALS = "region_ons string, block int, dates bigint"

    def __init__(self, warehouse: Warehouse):
        self._added = BatchTable(warehouse, self.ADDED, self.SCHEMA)
        self._withdrawn = BatchTable(warehouse, self.WITHDRAWN, self.WITHDRAWALS)

    def add(self, closure: DataFrame, counts: DataFrame, batch_id: int) -> None:
        """Write a batch of charger counts and its tombstones."""
        self._withdrawn.add(batch_id, covered_dates(counts, closure))
        tombstones = self._withdrawn.read_batches([batch_id]).drop("batch")
        self._added.add(batch_id, drop_covered(counts, tombstones))

    def read(self) -> DataFrame:
        """Read the table as of the last complete batch."""
        batch_ids = self._added.batches()
        tombstones = union_date_sets(
            self._withdrawn.read_batches(batch_ids).drop("batch")
        )
        return drop_covered(
            self._added.read_batches(batch_ids).drop("batch"), tombstones
        )


class AtomicChargers:
    """Keeps an ``AtomicChargerTable`` up to date."""

    def __init__(self, warehouse: Warehouse, closure: DataFrame):
        self._warehouse = warehouse
        self._closure = closure
        self.table = AtomicChargerTable(warehouse)

    def start(
        self, chargers: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over charger counts."""
        counts = chargers.drop("region_name")
        write_batch = partial(self.table.add, self._closure)
        return start_stream(
            counts, write_batch, self._warehouse, self.table.NAME, trigger_interval
        )


class ChargerLoad:
    """Maintains vehicles per charger for each region and quarter that has both counts."""

    NAME = "charger_load"
    SCHEMA = (
        "region_ons string, quarter date, vehicles bigint, chargers bigint,"
        " vehicles_per_charger double"
    )

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.table = KeyedTable(warehouse, self.NAME, self.SCHEMA, REGION_QUARTER)

    def start(
        self,
        chargers: DataFrame,
        vehicles: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query over both streams. State holds two numbers per key, not input rows."""
        pairs = published_pairs(chargers, vehicles)
        ratios = pairs.withColumn("vehicles_per_charger", ratio("vehicles", "chargers"))
        write_batch = partial(merge_updates, self.table)
        return start_stream(
            ratios, write_batch, self._warehouse, self.NAME, trigger_interval
        )


@job
def stream_chargers_atomic(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream charger counts, retracting a region's rows for quarters that a descendant reports."""
    atomic_chargers = AtomicChargers(
        Warehouse(spark, target), compute_lookup_closure(spark, data_dir)
    )
    process_available_files(atomic_chargers.start, spark, data_dir, "charger_counts")
    return atomic_chargers.table.read()


@job
def stream_vehicles_per_charger(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream charger and vehicle counts and compute their ratio once both have arrived."""
    charger_load = ChargerLoad(Warehouse(spark, target))
    process_available_files(
        charger_load.start, spark, data_dir, "charger_counts", "vehicle_counts"
    )
    return charger_load.table.read()
