"""A folder of Parquet tables written by the jobs. Concurrent writers are not supported.

Replacing a table never deletes it. The new version is written to a staging path and swapped in
when complete. The old version is archived under ``_replaced``, which is safe to empty at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from kerbwatt.runtime import scratch_folder, run_concurrently
from kerbwatt.sources import filesystem
from kerbwatt.sources.tables import table_path

SUCCESS_MARKER = "_SUCCESS"


def writer_with_success_marker(df: DataFrame, mode: str) -> DataFrameWriter:
    """Return a writer that creates a success marker, even if the cluster config disables them."""
    return df.write.mode(mode).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


class Warehouse:
    """Manages the tables under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return table_path(self.root, name)

    def holds(self, name: str) -> bool:
        """Return whether the table's path exists, regardless of what wrote it."""
        return filesystem.exists(self.spark, self.path(name))

    def has(self, name: str, marker: str = SUCCESS_MARKER) -> bool:
        """Return whether a table has a marker file. The default marker means a completed write."""
        return filesystem.exists(self.spark, f"{self.path(name)}/{marker}")

    def mark(self, name: str, marker: str) -> None:
        """Add a marker file, whose name must start with ``_``. Replacing the table removes it."""
        filesystem.touch(self.spark, f"{self.path(name)}/{marker}")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a stored table, inferring the schema from its files if ``schema`` is omitted."""
        return self.spark.read.load(
            filesystem.escape_glob(self.path(name)), "parquet", schema
        )

    def names(self) -> list[str]:
        """List all table names, including those of incomplete tables."""
        paths = filesystem.glob_paths(
            self.spark, table_path(filesystem.escape_glob(self.root), "*")
        )
        return sorted(PurePosixPath(path).stem for path in paths)

    def is_at(self, folder: str) -> bool:
        """Return whether ``folder`` is the warehouse root, comparing fully qualified paths."""
        root, other = (
            filesystem.qualify_path(self.spark, str(path))
            for path in (self.root, folder)
        )
        return root == other

    def replace(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Replace a whole table and read it back. ``df`` may be derived from the same table."""
        version = (
            f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        staging_path = f"{self.root}/_incoming-{version}"
        try:
            writer_with_success_marker(df, "error").parquet(
                staging_path, partitionBy=list(partition_by) or None
            )
            self._swap(
                self.path(name),
                staging_path,
                table_path(f"{self.root}/_replaced", version),
            )
        finally:
            filesystem.remove_owned_folder(self.spark, staging_path)
        return self.read(name, df.schema)

    def replace_partitions(
        self, name: str, df: DataFrame, *partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and read the table back."""
        writer = writer_with_success_marker(df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(name), partitionBy=list(partition_by))
        return self.read(name, df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently and read them back."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        writer_with_success_marker(df, "append").parquet(self.path(name))

    def _swap(self, path: str, staging_path: str, archive_path: str) -> None:
        if not filesystem.exists(self.spark, path):
            filesystem.move(self.spark, staging_path, path)
            return
        filesystem.move(self.spark, path, archive_path)
        try:
            filesystem.move(self.spark, staging_path, path)
        except Exception:
            filesystem.move(self.spark, archive_path, path)
            raise
