"""Remove repeated byte strings using a partitioned suffix array.

1. Bucket each suffix by its minimizer, the q-gram with the smallest hash in its first
   ``min_bytes``. Adjacent suffixes usually share a minimizer and are shuffled as one piece of text.
2. Skip buckets with a single piece, which are already sorted. They can be identified from the keys
   alone, so most text never enters the sort.
3. Partition the remaining buckets into blocks, and sort each block to a depth of ``min_bytes``
   using bucket-pointer refinement. Among suffixes that still share a bucket, all but the earliest
   are duplicates.
4. If a bucket is too large for a block, deduplicate its pieces and split it by longer q-grams,
   recursively if needed.

Hashes are only used for partitioning. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from kerbwatt.llm.arrays import (
    TextBuffer,
    start_mask_to_offsets,
    changes,
    iter_chunks,
    segment_ids,
    concat_ranges,
    slice_by_size,
)
from kerbwatt.llm.occurrences import (
    POSSIBLY_SHARED,
    Occurrences,
    to_chunk_positions,
    find_match_positions,
)
from kerbwatt.llm.scratch import store, stored_result
from kerbwatt.llm.skew import lookup, with_salted_aggregates
from kerbwatt.llm.suffix_sort import (
    MAX_DEPTH,
    SuffixRuns,
    bucket_runs,
    qgram_size,
    refine_buckets,
)
from kerbwatt.llm.tables import (
    deduplicate_documents,
    select_id_and_text,
    read_documents,
    text_or_empty,
    total_bytes,
)

BUCKET_PIECES = 1000
_BLOCK_BYTES = 1 << 19
_SPLIT_FACTOR = 8
# A piece holds the bytes from start to end, with its bucket's q-gram at offset `lead`. Its
# `bytes` column is null if the piece is already known to be a duplicate.
_PIECES_SCHEMA = (
    "bucket long, doc_id long, start long, end long, lead long, bytes binary"
)
_SPAN_COLUMNS = ("doc_id", "start", "end")

SUFFIX_DEDUP_SQL = """
WITH spelled AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents
), bytes AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM spelled
), strings AS (
    SELECT *, string_agg(byte, '') OVER ahead AS string FROM bytes
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)
), judged AS (
    SELECT doc_id, place, byte, length(string) = 200
        AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS seen
    FROM strings
), marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
    FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER along AS opens FROM marked
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (removed) AS n_removed,
    count(byte) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts at an earlier position.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Matching uses the original text and never crosses document boundaries. Returns ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` (zero-based, end exclusive), the remaining bytes as
    ``kept``, and ``text``, which is valid UTF-8: a character split by a span boundary is kept only
    if its first byte is. The input row is nested in ``document`` to avoid column name collisions.

    Null text has zero bytes and stays null. Rows are deduplicated by id, keeping the greatest
    text; rows with a null id are excluded from matching and keep all their bytes. Empty input
    produces empty output. Texts of any length are processed in full, with suffix sorting
    distributed across tasks.
    """
    if not 1 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between 1 and {MAX_DEPTH}")
    docs = deduplicate_documents(docs)
    repeats = _find_repeated_spans(
        select_id_and_text(docs).filter(col("doc_id").isNotNull()), min_bytes
    )
    nested_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("document"))
    docs_with_spans = nested_docs.join(repeats, "doc_id", "left").withColumns(
        {
            "bytes": text_or_empty("document.text").cast("binary"),
            "spans": coalesce("spans", array()),
        }
    )
    return docs_with_spans.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _concat_outside_spans(lambda position: position).cast("binary").alias("kept"),
        when(
            col("document.text").isNotNull(), _concat_outside_spans(_next_char_boundary)
        ).alias("text"),
        "document",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occurred earlier."""
    zero = lit(0).cast("long")
    return remove_repeated_bytes(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        aggregate("spans", zero, lambda acc, span: acc + span.end - span.start).alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


@stored_result
def _find_repeated_spans(texts: DataFrame, depth: int) -> DataFrame:
    width = depth - qgram_size(depth) + 1
    estimated_runs = 2 * total_bytes(texts) // (width + 1)
    shared_anchors = store(
        find_match_positions(
            texts, partial(_bucket_keys, depth), POSSIBLY_SHARED, estimated_runs
        )
    )
    pieces = store(
        texts.join(shared_anchors, "doc_id").mapInArrow(
            partial(_extract_pieces, depth), _PIECES_SCHEMA
        )
    )
    is_duplicate = col("bytes").isNull()
    spans = [
        pieces.filter(is_duplicate),
        *_repeats_by_level(pieces.filter(~is_duplicate), depth, width),
    ]
    return _merge_spans(
        reduce(DataFrame.union, [df.select(*_SPAN_COLUMNS) for df in spans])
    )


def _bucket_keys(depth: int, chunk: pa.RecordBatch) -> tuple[Occurrences, np.ndarray]:
    texts = TextBuffer(chunk["text"])
    runs = bucket_runs(texts, depth)
    text_idx = texts.owner(runs.anchor)
    doc_ids = chunk["doc_id"].to_numpy()[text_idx]
    return (
        Occurrences(runs.bucket, doc_ids, runs.anchor - texts.offsets[text_idx]),
        runs.bucket >> 32,
    )


def _extract_pieces(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the pieces of shared buckets. Duplicates within an output batch get null bytes."""
    for chunk in iter_chunks(batches):
        chunk = chunk.sort_by("doc_id")
        texts = TextBuffer(chunk["text"])
        runs = bucket_runs(texts, depth)
        is_shared = np.isin(
            runs.anchor,
            to_chunk_positions(chunk["places"], texts.offsets),
            kind="table",
        )
        runs = SuffixRuns(*(column[is_shared] for column in runs))
        for batch_slice in slice_by_size(runs.count + depth, 2 * _BLOCK_BYTES):
            bucket, start, count, anchor = (column[batch_slice] for column in runs)
            end = start + count + depth - 1
            text_idx = texts.owner(start)
            encoded = texts.cut(start, end).dictionary_encode()
            codes = encoded.indices.to_numpy()
            is_first = changes(np.maximum.accumulate(codes))
            yield pa.record_batch(
                {
                    "bucket": bucket.view(np.int64),
                    "doc_id": chunk["doc_id"].take(text_idx),
                    "start": start - texts.offsets[text_idx],
                    "end": end - texts.offsets[text_idx],
                    "lead": anchor - start,
                    "bytes": encoded.dictionary.take(pa.array(codes, mask=~is_first)),
                }
            )


def _repeats_by_level(pieces: DataFrame, depth: int, width: int) -> Iterator[DataFrame]:
    """Sort the buckets that fit in a block, and recursively split oversized ones.

    Each piece contains at most ``width`` suffixes.
    """
    bucket_sizes = pieces.groupBy("bucket").count()
    oversized_buckets = store(bucket_sizes.filter(col("count") > BUCKET_PIECES))
    num_blocks = pieces.count() * (depth + width // 2) // _BLOCK_BYTES + 1
    if oversized_buckets.isEmpty():
        yield _sort_in_blocks(pieces, depth, num_blocks)
        return
    pieces_with_counts = lookup(
        pieces, oversized_buckets, "bucket", ["doc_id", "start"], "left"
    )
    yield _sort_in_blocks(
        pieces_with_counts.filter(col("count").isNull()), depth, num_blocks
    )

    position = struct("doc_id", "start")
    skewed = pieces_with_counts.filter(col("count").isNotNull())
    skewed = with_salted_aggregates(
        skewed, ["bytes"], ["doc_id", "start"], F.min(position).alias("first")
    )
    skewed = store(skewed)
    yield skewed.filter(position != col("first"))
    if width > 1:
        width = -(-width // _SPLIT_FACTOR)
        rebucketed = _split_pieces(
            skewed.filter(position == col("first")), depth, width
        )
        yield from _repeats_by_level(rebucketed, depth, width)


def _split_pieces(pieces: DataFrame, depth: int, width: int) -> DataFrame:
    """Rebucket suffixes into bands of ``width`` by their distance from the bucket's q-gram.

    All suffixes in a band cover the same ``depth - width + 1`` bytes around that q-gram. The new
    bucket key is a hash of those bytes and the band, so equal suffixes stay in the same bucket.
    """
    lead, band = col("lead"), col("band")
    last_suffix = length("bytes") - depth
    bands = sequence(floor((lead - last_suffix) / width), floor(lead / width))
    nearest_suffix = lead - band * width
    first = greatest(nearest_suffix - width + 1, lit(0))
    last = least(nearest_suffix, last_suffix)
    common_bytes = _slice_bytes(nearest_suffix, nearest_suffix + depth - width + 1)
    return pieces.withColumn("band", explode(bands)).select(
        xxhash64(band, common_bytes).alias("bucket"),
        "doc_id",
        (col("start") + first).alias("start"),
        (col("start") + last + depth).alias("end"),
        (lead - first).alias("lead"),
        _slice_bytes(first, last + depth).alias("bytes"),
    )


def _sort_in_blocks(pieces: DataFrame, depth: int, num_blocks: int) -> DataFrame:
    def find_duplicate_spans(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        # Dictionary-encode so identical pieces are sorted once and share their suffix pointers.
        encoded = block["bytes"].combine_chunks().dictionary_encode()
        texts = TextBuffer(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        suffix_counts = np.diff(texts.offsets)[codes] - depth + 1
        pointers = refine_buckets(texts, depth)[
            concat_ranges(texts.offsets[codes], suffix_counts)
        ]

        suffix_idx = np.arange(len(pointers))
        earliest_idx = np.full(len(texts.data), len(pointers))
        np.minimum.at(earliest_idx, pointers, suffix_idx)
        is_duplicate = earliest_idx[pointers] < suffix_idx
        piece_idx = segment_ids(suffix_counts)
        offsets = start_mask_to_offsets(changes(is_duplicate) | changes(piece_idx))
        run_starts = offsets[:-1][is_duplicate[offsets[:-1]]]
        run_lengths = np.diff(offsets)[is_duplicate[offsets[:-1]]]
        starts = concat_ranges(block["start"].to_numpy(), suffix_counts)[run_starts]
        doc_ids = block["doc_id"].take(piece_idx[run_starts])
        return pa.table(
            {
                "doc_id": doc_ids,
                "start": starts,
                "end": starts + run_lengths + depth - 1,
            }
        )

    num_blocks = max(
        num_blocks,
        4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    block_id = pmod("bucket", lit(num_blocks)).alias("block")
    grouped = pieces.select(block_id, "doc_id", "start", "bytes").groupBy("block")
    return grouped.applyInArrow(
        find_duplicate_spans, "doc_id long, start long, end long"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn("opens", col("start") > prev_max_end)
    with_run_ids = with_run_starts.withColumn("run", count_if("opens").over(doc_window))
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = with_run_ids.groupBy("doc_id", "run").agg(span.alias("span"))
    return merged.groupBy("doc_id").agg(sort_array(collect_list("span")).alias("spans"))


def _slice_bytes(start: Column, end: Column) -> Column:
    return substring("bytes", (start + 1).cast("int"), (end - start).cast("int"))


def _concat_outside_spans(adjust: Callable[[Column], Column]) -> Column:
    """Concatenate the bytes outside the spans, applying ``adjust`` to each boundary."""
    starts = array_prepend("spans.end", lit(0).cast("long"))
    ends = array_append("spans.start", length("bytes").cast("long"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: _slice_bytes(adjust(start), adjust(end)).cast("string"),
    )
    return array_join(gaps, "")


def _next_char_boundary(position: Column) -> Column:
    """Advance a byte position past any UTF-8 continuation bytes (0x80 to 0xBF)."""
    continuation_hex = regexp_extract(
        F.hex(_slice_bytes(position, position + 3)), "^(?:[89AB].)*", 0
    )
    return position + shiftright(length(continuation_hex), 1)
