"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Exact duplicates are reduced to one representative. Representatives whose BagMinHash signatures
agree in a band share an LSH bucket. Every candidate pair in a bucket is covered without
materializing the pairs:

1. Members are compared with the bucket's first member, which resolves a bucket of near duplicates
   in one pass.
2. Where several classes remain, members that share too few shingles with others to reach the
   threshold are pruned. This empties buckets caused by a common passage.
3. The remaining members are compared with a growing number of pivots from outside the bucket's
   main class, until the bucket holds one class or is empty. Each task takes a tile (one bounded
   block of members and one of pivots) and emits only the edges between classes.

Every comparison uses the exact shingle multisets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from kerbwatt.llm.arrays import (
    CHUNK_BYTES,
    TextBuffer,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from kerbwatt.llm.bag_minhash import (
    band_keys,
    pairwise_overlaps,
    shingle_bags,
    shingle_hashes,
    minhash_signatures,
    weighted_jaccard,
)
from kerbwatt.llm.components import connected_components, local_component_roots
from kerbwatt.llm.occurrences import POSSIBLY_SHARED, Occurrences, find_match_positions
from kerbwatt.llm.scratch import store, stored_result
from kerbwatt.llm.skew import (
    broadcast_if_small,
    lookup,
    salted_join,
    with_salted_aggregates,
)
from kerbwatt.llm.tables import (
    deduplicate_documents,
    select_id_and_text,
    read_documents,
)

# Target load per block, where a text's load is its shingle count plus _TEXT_OVERHEAD.
BLOCK_LOAD = 400_000
_TEXT_OVERHEAD = 300
_PIVOT_GROWTH = 8
_TILE_KEYS = ("bucket", "block", "pivot_block")
_EPSILON = 1e-9


@stored_result
def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 4,
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``, the minimum id in its connected component.

    Two texts are linked if the weighted Jaccard similarity of their shingles, weighted by count,
    is at least ``threshold``. Words are split on ASCII whitespace and compared exactly. With the
    defaults, LSH misses one in twenty million pairs at 0.8; there are no false positives.

    Identical texts always share a class, with null treated as empty. A text with fewer words than
    a shingle has one shingle. Rows are deduplicated by id, keeping the greatest text; a row with a
    null id gets a null class. Other columns are ignored, empty input gives empty output, and texts
    are never truncated.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_size) < 1:
        raise ValueError("threshold must be in (0, 1], and all sizes at least one")
    texts = deduplicate_documents(select_id_and_text(docs))
    docs_with_id = texts.filter(F.col("doc_id").isNotNull())
    hashed = docs_with_id.withColumn("digest", unhex(sha2("text", 256)))
    schema = "doc_id long, digest binary, size long, buckets array<long>"
    signatures = store(
        hashed.mapInArrow(
            partial(_minhash_batches, shingle_words, bands, band_size), schema
        )
    )
    signatures = store(
        with_salted_aggregates(
            signatures, ["digest"], ["doc_id"], F.min("doc_id").alias("node")
        )
    )

    representatives = signatures.filter(F.col("doc_id") == F.col("node"))
    members = representatives.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    roots = _link_buckets(members, docs_with_id, threshold, shingle_words)

    with_roots = lookup(
        signatures.select("doc_id", "node"), roots, "node", ["doc_id"], "left"
    )
    classes = with_roots.select("doc_id", coalesce("root", "node").alias("class_id"))
    docs_without_id = texts.filter(F.col("doc_id").isNull()).select("doc_id")
    return classes.unionByName(docs_without_id, allowMissingColumns=True)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a near-duplicate class and flag one per class as ``kept``."""
    classes = near_duplicate_classes(read_documents(spark, data_dir))
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def _minhash_batches(
    width: int, bands: int, band_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_hashes = bands * band_size
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + num_hashes, CHUNK_BYTES
        ):
            chunk = batch[row_slice]
            bags = shingle_bags(TextBuffer(chunk["text"]), width)
            size = bags.sizes()
            keys = band_keys(minhash_signatures(bags, num_hashes), bands)[size > 0]
            buckets = list_array(
                keys.reshape(-1), lengths_to_offsets(bands * (size > 0))
            )
            columns = {"doc_id": chunk["doc_id"], "digest": chunk["digest"]}
            yield pa.record_batch({**columns, "size": size, "buckets": buckets})


def _link_buckets(
    members: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return ``node`` and ``root`` for the connected components of all edges within buckets."""
    aggregates = F.min("doc_id").alias("pivot"), count("*").alias("members")
    with_counts = with_salted_aggregates(members, ["bucket"], ["doc_id"], *aggregates)
    members = store(with_counts.filter(F.col("members") > 1))
    texts = store(_filter_member_texts(members, texts))

    non_pivots = members.filter(F.col("doc_id") != F.col("pivot"))
    roots = connected_components(_verify_pairs(non_pivots, texts, threshold, width))
    members = _unresolved_buckets(non_pivots, roots)
    if members.isEmpty():
        return roots
    members = _unresolved_buckets(
        _prune_by_shingle_overlap(members, texts, threshold, width), roots
    )

    pivot_blocks = 1
    while not members.isEmpty():
        is_pivot = (F.col("root") != F.col("main")) & (
            _block_id("outside_load") < pivot_blocks
        )
        tiles = _build_tiles(members, is_pivot, pivot_blocks).join(
            _filter_member_texts(members, texts), "doc_id"
        )
        edges = tiles.groupBy(*_TILE_KEYS).applyInArrow(
            _make_tile_linker(threshold, width), roots.schema
        )
        roots = connected_components(roots.union(edges))
        pending = members.filter(
            ~is_pivot & (_block_count("outside_load") > pivot_blocks)
        )
        members = pending if pending.isEmpty() else _unresolved_buckets(pending, roots)
        pivot_blocks *= _PIVOT_GROWTH
    return roots


def _filter_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "semi"
    )


def _block_count(load_col: str) -> Column:
    return ceil(F.col(load_col) / BLOCK_LOAD)


def _block_id(load_col: str) -> Column:
    return pmod(xxhash64("doc_id"), _block_count(load_col))


def _unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep buckets with several classes. Add their main class, total load and non-main load."""
    members = members.select("bucket", "doc_id", "size")
    with_roots = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "doc_id"))
    class_loads = with_roots.groupBy("bucket", "root").agg(
        F.sum(F.col("size") + _TEXT_OVERHEAD).alias("load")
    )
    buckets = class_loads.groupBy("bucket").agg(
        max_by("root", struct("load", "root")).alias("main"),
        F.sum("load").alias("whole_load"),
        (F.sum("load") - F.max("load")).alias("outside_load"),
    )
    unresolved = store(buckets.filter(F.col("outside_load") > 0))
    return store(lookup(with_roots, unresolved, "bucket", ["doc_id"]))


def _prune_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Keep the members with enough shingles repeated, in any member, to reach the threshold."""

    def extract_shingles(chunk: pa.RecordBatch) -> tuple[Occurrences, np.ndarray]:
        hashes, counts = shingle_hashes(TextBuffer(chunk["text"]), width)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
        return Occurrences(hashes, doc_ids, concat_ranges(0, counts)), hashes >> 32

    total_shingles = (
        members.select("doc_id", "size").distinct().agg(F.sum("size")).first()[0]
    )
    matches = find_match_positions(
        _filter_member_texts(members, texts),
        extract_shingles,
        POSSIBLY_SHARED,
        total_shingles,
    )
    shared_counts = matches.select(
        "doc_id", F.size("places").cast("long").alias("shared")
    )
    with_counts = members.join(shared_counts, "doc_id")
    return with_counts.filter(F.col("shared") / F.col("size") >= threshold - _EPSILON)


def _build_tiles(members: DataFrame, is_pivot: Column, pivot_blocks: int) -> DataFrame:
    """Pair every member block with every pivot block of the same bucket."""

    def assign_tiles(
        df: DataFrame, block: Column, pivot_block: Column, as_pivots: bool
    ) -> DataFrame:
        tiled = df.select(
            "bucket", block, pivot_block, "doc_id", "root", lit(as_pivots)
        )
        return tiled.toDF(*_TILE_KEYS, "doc_id", "root", "is_pivot")

    def explode_block_ids(num_blocks: Column) -> Column:
        return explode(sequence(lit(0), num_blocks - 1))

    active_pivot_blocks = least(_block_count("outside_load"), lit(pivot_blocks))
    pivots = members.filter(is_pivot)
    return assign_tiles(
        members, _block_id("whole_load"), explode_block_ids(active_pivot_blocks), False
    ).union(
        assign_tiles(
            pivots,
            explode_block_ids(_block_count("whole_load")),
            _block_id("outside_load"),
            True,
        )
    )


def _make_tile_linker(threshold: float, width: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that emits one edge per class in a tile that merges into a lower class id."""

    def link_tile(tile: pa.Table) -> pa.Table:
        is_pivot = tile["is_pivot"].to_numpy()
        classes, node = np.unique(tile["root"].to_numpy(), return_inverse=True)
        text = tile["text"].combine_chunks()
        left, right = (
            shingle_bags(TextBuffer(text.filter(mask)), width)
            for mask in (is_pivot, ~is_pivot)
        )
        overlap = pairwise_overlaps(left, right)
        union = left.sizes()[:, None] + right.sizes() - overlap
        left_idx, right_idx = np.nonzero(overlap / union >= threshold)
        roots = classes[
            local_component_roots(
                len(classes), node[is_pivot][left_idx], node[~is_pivot][right_idx]
            )
        ]
        return pa.table({"node": classes, "root": roots}).filter(roots < classes)

    return link_tile


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Keep the (``doc_id``, ``pivot``) pairs whose texts meet the similarity threshold."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_cols = batch["text"], batch["pivot_text"]
            for row_slice in slice_by_size(
                sum(pc.binary_length(col).to_numpy() for col in text_cols), CHUNK_BYTES
            ):
                similarity = weighted_jaccard(
                    *(
                        shingle_bags(TextBuffer(col[row_slice]), width)
                        for col in text_cols
                    )
                )
                yield batch[row_slice].select(["doc_id", "pivot"]).filter(
                    similarity >= threshold
                )

    pairs = store(pairs.select("doc_id", "pivot").distinct())
    pivot_texts = _filter_member_texts(
        pairs.select("pivot").toDF("doc_id"), texts
    ).toDF("pivot", "pivot_text")
    text_pairs = salted_join(
        pairs.join(texts, "doc_id"), pivot_texts, "pivot", ["doc_id"]
    )
    return text_pairs.mapInArrow(filter_similar, "doc_id long, pivot long")
