"""Helpers for shared scratch space, checkpointing, staging and concurrent Spark actions."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbwatt.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Parquet's default row group size, which is buffered for each open file.
ROW_GROUP_BYTES = 128 * 2**20

_temporary_paths: ContextVar[list[str]] = ContextVar("short_lived")


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kerbwatt-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/kerbwatt-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but as Parquet, so later plans get size statistics and pruned scans."""
    spark = df.sparkSession
    path = scratch_folder(spark)
    _temporary_paths.get([]).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def stage_partitioned(df: DataFrame, key: str, folders: int) -> DataFrame:
    """Like ``stage``, but partitioned by ``key`` to enable partition pruning.

    The key must have at most ``folders`` distinct values. Each task then keeps one writer open per
    partition instead of sorting its rows. Row groups are scaled down so that these writers together
    buffer no more than a single writer would by default.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    _temporary_paths.get([]).append(path)
    writer = df.write.partitionBy(key).option(
        "parquet.block.size", ROW_GROUP_BYTES // folders
    )
    previous_limit = spark.conf.get(OPEN_FILES_SETTING)
    # Add one because Spark falls back to sorting as soon as the writer limit is reached.
    spark.conf.set(OPEN_FILES_SETTING, folders + 1)
    try:
        writer.parquet(path)
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_limit)
    return (
        spark.read.schema(df.schema)
        .parquet(filesystem.escape_glob(path))
        .select(*df.columns)
    )


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the staging directories created within this context."""
    staged_paths: list[str] = []
    token = _temporary_paths.set(staged_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in staged_paths:
            filesystem.remove_owned_folder(spark, path)


def repartition_across_cores(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame across all cores.

    Adaptive query execution sizes partitions by bytes and would otherwise use a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *cols)


def repartition_small_scan(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= cores
        else repartition_across_cores(df, *cols)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write is left running.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
