"""Incrementally updated Parquet tables, partitioned by batch ID.

Each batch is written to its own partition, which becomes visible once committed. Committed data is
never rewritten, so write cost depends only on the batch size, an interrupted write leaves the table
unchanged, and replaying a batch is idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbwatt.operators.joins import join_null_safe
from kerbwatt.sources import filesystem
from kerbwatt.sources.tables import empty_dataframe
from kerbwatt.sources.warehouse import (
    SUCCESS_MARKER,
    Warehouse,
    writer_with_success_marker,
)

SNAPSHOTS = "_snapshots"
# Prefix of the marker file whose name lists a keyed table's key columns.
KEY_MARKER = "_KEY-"


class BatchTable:
    """A table whose rows are appended in numbered batches."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self._spark = warehouse.spark
        self._path = warehouse.path(name)
        self._schema = schema
        self._written: set[int] = set()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in order, optionally only those less than ``before``."""
        pattern = f"{filesystem.escape_glob(self._path)}/batch=*/{SUCCESS_MARKER}"
        markers = filesystem.glob_paths(self._spark, pattern)
        batch_ids = (int(re.findall(r"batch=(\d+)", marker)[-1]) for marker in markers)
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, unless a previous attempt has already committed it."""
        path = f"{self._path}/batch={batch_id}"
        if not filesystem.exists(self._spark, f"{path}/{SUCCESS_MARKER}"):
            writer_with_success_marker(
                df.to(StructType.fromDDL(self._schema)), "overwrite"
            ).parquet(path)
            self._written.add(batch_id)

    def prune(self, before: int) -> None:
        """Delete batches with IDs less than ``before``, but only those written by this instance."""
        for batch_id in [batch_id for batch_id in self._written if batch_id < before]:
            filesystem.remove_owned_folder(
                self._spark, f"{self._path}/batch={batch_id}"
            )
            self._written.remove(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was before a given batch."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self._schema}, batch bigint"
        if not batch_ids:
            return empty_dataframe(self._spark, schema)
        paths = [
            filesystem.escape_glob(f"{self._path}/batch={batch_id}")
            for batch_id in batch_ids
        ]
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )


class KeyedTable:
    """A merge-on-read table in which each batch replaces or deletes all rows for its keys.

    Keys need not be unique. Every ``compact_every`` batches, the current rows are compacted into a
    snapshot, so a read never merges more than that many batches. Data that this run wrote before
    the previous snapshot is then deleted; newer partitions are kept as they may still have readers.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self._changes = BatchTable(warehouse, name, f"{schema}, deleted boolean")
        self._snapshots = BatchTable(
            warehouse, name + SNAPSHOTS, f"{schema}, deleted boolean"
        )
        self._mark_key = partial(warehouse.mark, name, KEY_MARKER + "-".join(key))
        self._key = list(key)
        self._compact_every = compact_every

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if none is committed."""
        return max(self._changes.batches(), default=-1) + 1

    def merge(
        self, batch_id: int, df: DataFrame, delete_where: Column | bool = False
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys.

        A row matching ``delete_where`` is a tombstone: it only deletes its key's existing rows.
        """
        self._mark_key()
        self._changes.add(batch_id, df.withColumn("deleted", lit(delete_where)))
        if batch_id and batch_id % self._compact_every == 0:
            self._snapshots.add(
                batch_id, self.read(batch_id + 1).withColumn("deleted", lit(False))
            )
            previous_snapshot_id = max(self._snapshots.batches(batch_id), default=0)
            self._changes.prune(previous_snapshot_id)
            self._snapshots.prune(previous_snapshot_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Read the change records of one batch; ``deleted`` flags the tombstones."""
        return self._changes.read_batches([batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, optionally as they were before a recent batch."""
        snapshot = self._snapshots.batches(before)[-1:]
        deltas = [
            batch_id
            for batch_id in self._changes.batches(before)
            if [batch_id] > snapshot
        ]
        df = self._changes.read_batches(deltas)
        if snapshot:
            df = df.unionByName(self._snapshots.read_batches(snapshot))
        # The oldest partition holds most of the table and overrides nothing, so it is excluded from
        # the aggregation and only appears on the probe side of the join.
        update_batch_ids = (snapshot + deltas)[1:]
        if update_batch_ids:
            changes_by_key = self._changes.read_batches(update_batch_ids).groupBy(
                *self._key
            )
            latest_batches = changes_by_key.agg(F.max("batch").alias("newest"))
            df = join_null_safe(df, latest_batches, self._key, "left")
            df = df.filter("newest IS NULL OR batch = newest")
        return df.filter("NOT deleted").drop("batch", "newest", "deleted")


def read_batched(warehouse: Warehouse, name: str) -> DataFrame | None:
    """Return the current rows of a batch or keyed table, or None if no batch is committed."""
    spark = warehouse.spark
    table_dir = filesystem.escape_glob(warehouse.path(name))
    markers = filesystem.glob_paths(spark, f"{table_dir}/batch=*/{SUCCESS_MARKER}")
    if not markers:
        return None
    batch_df = spark.read.parquet(
        filesystem.escape_glob(markers[-1].removesuffix(SUCCESS_MARKER))
    )
    key_markers = filesystem.glob_paths(spark, f"{table_dir}/{KEY_MARKER}*")
    if not key_markers:
        return BatchTable(warehouse, name, batch_df.schema.toDDL()).read()
    key_cols = key_markers[0].rpartition(KEY_MARKER)[2].split("-")
    return KeyedTable(
        warehouse, name, batch_df.drop("deleted").schema.toDDL(), key_cols
    ).read()
