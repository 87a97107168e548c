"""Exact ranks and order statistics for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    rank,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from kerbwatt.runtime import checkpoint


def _assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows evenly and add the partition ID as ``slice``."""
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "slice", spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to give every consumer the same partitioning.
    return checkpoint(partitioned)


def with_neighbours(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``preceding`` and ``following`` structs holding the ``order_cols`` of the adjacent rows.

    Equivalent to ``lag`` and ``lead``, but scales to groups of any size: the window runs within
    each range partition, and only boundary values are combined across partitions. ``order_cols``
    must uniquely identify a row within its group.
    """
    partitioned = _assign_range_slices(df, group_cols, order_cols).withColumn(
        "place", struct(*order_cols)
    )
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    boundaries = partitioned.groupBy(*group_cols, "slice").agg(
        lag(F.max("place")).over(group_window).alias("preceding"),
        lead(F.min("place")).over(group_window).alias("following"),
    )
    return partitioned.join(boundaries, [*group_cols, "slice"]).select(
        *df.columns,
        coalesce(lag("place").over(slice_window), "preceding").alias("preceding"),
        coalesce(lead("place").over(slice_window), "following").alias("following"),
    )


def value_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each distinct value's position in its group. Keys and values must be non-null.

    ``ties``, ``below`` and ``above`` count the rows with an equal, smaller and greater value.
    Equal values are counted before the shuffle, and the distinct values are range-partitioned
    evenly. Running totals are then computed within each partition and across partition subtotals,
    so no task has to process a whole group.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("ties"))
    partitioned = _assign_range_slices(value_counts, group_cols, [value_col])
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "slice")
        .agg(F.sum("ties").alias("size"))
        .select(
            *group_cols,
            "slice",
            (F.sum("size").over(group_window.orderBy("slice")) - col("size")).alias(
                "start"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    running_total = F.sum("ties").over(
        Window.partitionBy(*group_cols, "slice").orderBy(value_col)
    )
    return (
        partitioned.withColumn("running", running_total)
        .join(offsets, [*group_cols, "slice"])
        .selectExpr(
            *group_cols,
            value_col,
            "ties",
            "start + running - ties AS below",
            "total - start - running AS above",
        )
    )


def median(value_col: str) -> Column:
    """Aggregate ``value_positions`` into the median, averaging the middle two for even counts."""
    middle_value = when(expr("abs(below - above) <= ties"), col(value_col))
    return F.min(middle_value) / 2 + F.max(middle_value) / 2


def gini(value_col: str) -> Column:
    """Aggregate ``value_positions`` into the Gini coefficient, or null if the values sum to zero.

    In the sum of all pairwise differences, a value is added once per smaller value and subtracted
    once per greater value, so no self-join is needed.
    """
    weighted = col(value_col) * col("ties")
    return try_divide(
        F.sum(weighted * expr("below - above")), F.sum("ties") * F.sum(weighted)
    )


def top_n_with_ties(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, n: int
) -> DataFrame:
    """Add ``rank`` and keep the rows ranked in the top ``n`` of each group, including ties.

    Spark applies the rank limit in each task before the shuffle, so only candidates are shuffled.
    """
    ranked = df.withColumn(
        "rank", rank().over(Window.partitionBy(*group_cols).orderBy(order_by))
    )
    return ranked.filter(col("rank") <= n)


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``order_cols`` per key, with nulls sorting lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("best"))
        .select(*keys, "best.*")
    )
