"""Streaming file sources for directories that receive new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kerbwatt.sources import filesystem
from kerbwatt.sources.tables import SCHEMAS, table_path

# Limit the micro-batch size so that a failure during a backlog reprocesses at most one batch.
BATCH_BYTES_PER_CORE = 512 * 2**20
# By default, Spark ignores files more than a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that lists files recursively and accepts late files of any age."""
    batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=MAX_FILE_AGE,
        maxBytesPerTrigger=batch_bytes,
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place from a single file or a directory, using its declared schema."""
    path = filesystem.escape_glob(table_path(data_dir, name))
    if filesystem.is_file(spark, table_path(data_dir, name)):
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        path = table_path(filesystem.escape_glob(data_dir), f"{{{name}}}")
    return build_file_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)
