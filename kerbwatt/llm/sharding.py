"""Stratified shards with equal row counts that each preserve the corpus's source distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from kerbwatt.llm.scratch import store, stored_result
from kerbwatt.llm.tables import read_corpus_table, text_or_empty

_SLICES_PER_PARTITION = 8


def interleave_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    key: str = "doc_id",
    stratum: str = "source",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the consecutive position within the shard, to every row.

    Each source is shuffled by a seeded hash of ``key``. The row of rank r among n gets the
    fractional rank (r + u) / n, where u is a seeded per-source offset, so that small sources don't
    all cluster in the middle. All rows are ordered by that fraction and split into shards whose
    counts differ by at most one. Any contiguous range, including a shard, holds each source in
    proportion. The result doesn't depend on partitioning, and no source is ranked in a single task.

    A null source forms its own stratum. Rows with a null or duplicate key each get a slot. Texts
    (null, empty or long) and other columns pass through, but an existing ``shard`` or ``slot`` is
    replaced. Empty input gives empty output; with fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least one")
    fractional_ranks = _fractional_ranks(rows, seed, key, stratum)
    ranked = _with_group_rank(
        fractional_ranks.withColumn("corpus", lit(0)), "corpus", ["stratum"]
    )
    shard = expr(f"rank * {shards:d} div total")
    first_rank = expr(f"(shard * total + {shards - 1:d}) div {shards:d}")
    sharded = ranked.withColumn("shard", shard.cast("int"))
    row = col("row").withField("shard", col("shard"))
    row = row.withField("slot", col("rank") - first_rank)
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``interleave_shards`` to a new directory, partitioned by shard.

    Multiple tasks write each shard. Reading its files in part-number order gives slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards and return a manifest of positions, sizes and checksums."""
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return interleave_shards(manifest, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


@stored_result
def _fractional_ranks(rows: DataFrame, seed: int, key: str, stratum: str) -> DataFrame:
    # Null keys fall back to a content hash. JSON encoding keeps a null source distinct from others.
    content_hash = xxhash64(to_json(struct("*")))
    row_key = coalesce(col(key).cast("string"), content_hash.cast("string"))
    shuffled = rows.select(
        struct("*").alias("row"),
        to_json(array(stratum)).alias("stratum"),
        _uniform_hash(row_key, seed).alias("order"),
        content_hash.alias("content"),
    )
    ranked = _with_group_rank(store(shuffled), "stratum", ["content"])
    fraction = (col("rank") + _uniform_hash(col("stratum"), seed)) / col("total")
    return ranked.select("row", "stratum", fraction.alias("order"))


def _uniform_hash(value: Column, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), value), 11) / float(1 << 53)


def _with_group_rank(
    rows: DataFrame, group_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add each group's ``total`` and a 0-based ``rank`` by ``order``, which is uniform on [0, 1).

    Rows are ranked within slices of that range, so only per-slice counts go to a single partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.withColumn(
        "slice", floor(col("order") * _SLICES_PER_PARTITION * num_partitions)
    )
    group_window = Window.partitionBy(group_col)
    counts = sliced.groupBy(group_col, "slice").count()
    offsets = counts.select(
        group_col,
        "slice",
        (F.sum("count").over(group_window.orderBy("slice")) - col("count")).alias(
            "before"
        ),
        F.sum("count").over(group_window).alias("total"),
    )
    rank_in_slice = row_number().over(
        Window.partitionBy(group_col, "slice").orderBy("order", *tiebreakers)
    )
    return sliced.join(offsets, [group_col, "slice"]).withColumn(
        "rank", col("before") + rank_in_slice - 1
    )
