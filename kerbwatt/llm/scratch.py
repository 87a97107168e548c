"""Materialize intermediate tables in shared storage and delete them when no longer needed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.runtime import short_lived_stages, stage

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each action in the block as soon as it ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so it survives executor loss, and clean up its shuffle files."""
    with short_lived_shuffles(rows.sparkSession):
        return stage(rows)


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with short_lived_stages(rows.sparkSession):
            return caller_context.run(store, build(rows, *args, **kwargs))

    return wrapper
