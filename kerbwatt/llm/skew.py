"""Skew-resistant joins and aggregations for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
)

NUM_SALTS = 1024
BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def _add_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("salt", pmod(F.hash(*salt_cols), lit(NUM_SALTS)))


def with_salted_aggregates(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The grouping ``keys`` must not be null.

    Aggregates are combined before the shuffle and replicated once per salt in use, so a large
    group is spread across tasks, provided its rows differ in ``salt_cols``.
    """
    salted = _add_salt(df, salt_cols)
    groups = salted.groupBy(*keys).agg(*aggregates, collect_set("salt").alias("salt"))
    return salted.join(
        groups.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits in ``BROADCAST_BYTES``. It is scanned, so should be cheap to read."""
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Intended for joins without hot keys."""
    return broadcast(df) if fits_broadcast(df) else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table with few rows per key.

    ``df`` is salted by ``salt_cols``, and each lookup row is replicated for the salts that occur
    with its join key.
    """
    salted = _add_salt(df, salt_cols)
    replicated = lookup_df.join(salted.select(key, "salt").distinct(), key)
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise a ``salted_join``."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, salt_cols, how)
