"""Skew-tolerant joins, and group aggregates that avoid moving a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from kerbwatt.functions.numbers import proportion
from kerbwatt.runtime import repartition_across_cores, stage

# A join key with more right-side rows than this has enough fan-out to be worth salting.
MAX_UNSPLIT_FANOUT = 32
# Up to this many keys are pushed down to the scan as an IN filter; larger sets use a semi join.
MAX_LISTED_KEYS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of the left side.

    Skewed keys are split as in ``join_skewed``.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a standard inner, left, semi or anti join that tolerates key skew in ``left``.

    Adaptive query execution (AQE) splits a skewed key only if both sides were shuffled for this
    join and no downstream operator relies on its partitioning. An aggregation on the same key,
    before or after the join, is enough to prevent the split. Spark partitions a null-safe join by
    expressions that no other operator uses, so both conditions always hold for it.
    """
    return join_null_safe(left, right.dropna(subset=list(keys)), keys, how)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left ``join_null_safe`` where both sides may have duplicate keys.

    AQE detects skew from input size, so it misses keys with high fan-out. For those keys, left
    rows are salted by a hash of ``salt_by`` and right rows are replicated once per salt. The salt
    count is the square root of the right row count, which balances replication and join cost.
    """
    hot_keys = right.groupBy(*keys).count().filter(col("count") > MAX_UNSPLIT_FANOUT)
    if hot_keys.isEmpty():
        return join_null_safe(left, right, keys, how)
    hot_keys = stage(hot_keys.select(*keys, ceil(sqrt("count")).alias("_salts")))
    num_salts = coalesce("_salts", lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_null_safe(df, hot_keys, keys, "left").withColumn("_salt", salt)
        salted_key = struct(*keys, "_salt").alias("_slot")
        return repartition_across_cores(salted.select(*df.columns, salted_key), "_slot")

    replicated = salt_and_repartition(
        right, explode(sequence(lit(0), num_salts - 1))
    ).drop(*keys)
    joined = salt_and_repartition(left, pmod(xxhash64(salt_by), num_salts)).join(
        replicated, "_slot", how
    )
    return joined.drop("_slot")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, with predicate pushdown for small key sets."""
    key_rows = keys_df.select(key).dropna().take(MAX_LISTED_KEYS + 1)
    if len(key_rows) > MAX_LISTED_KEYS:
        return join_skewed(df, keys_df.select(key), [key], "left_semi")
    return df.filter(col(key).isin([value for (value,) in key_rows]))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    A window would move a whole group into one task. Partially aggregating before the shuffle and
    joining the result back supports groups of any size.
    """
    return join_null_safe(df, df.groupBy(*keys).agg(*aggregates), keys, "left")


def with_proportion(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Add ``proportion``, each row's rounded share of its group's total of ``measure``."""
    with_totals = with_group_aggregates(df, keys, F.sum(measure).alias("_total"))
    return with_totals.select(
        *df.columns, proportion(measure, "_total").alias("proportion")
    )
