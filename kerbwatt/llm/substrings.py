"""Remove passages duplicated from an earlier document, using fixed-size blocks as anchors.

1. Index each document by its non-overlapping blocks of ``(window + 1) // 2`` words. Any
   ``window`` consecutive words contain a full block, so no duplicate is missed.
2. Probe the index with every sliding window of the block size. A probe is a hit if an earlier
   document contains the block.
3. Extend both occurrences of a hit to ``window`` words, at every possible alignment. Merge the
   extensions that still match into maximal duplicate spans.

Extensions are grouped by hash instead of compared pairwise, so the cost is linear in the number
of documents that share a block. The false positive probability per window is about 1e-13,
regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, size

from kerbwatt.llm.arrays import (
    MIX_B,
    TextBuffer,
    WordSpans,
    start_mask_to_offsets,
    changes,
    iter_chunks,
    covered,
    list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    rolling_hashes,
    segment_sums,
)
from kerbwatt.llm.occurrences import (
    OccurrenceGroups,
    Occurrences,
    MatchRule,
    to_chunk_positions,
    find_match_positions,
)
from kerbwatt.llm.scratch import store, stored_result
from kerbwatt.llm.tables import (
    deduplicate_documents,
    select_id_and_text,
    read_documents,
    total_bytes,
)

_TYPICAL_WORD_BYTES = 6
_FORWARDED_PER_BLOCK = 4
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>,"
    " text string"
)

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen FROM windows
), marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original text,
    before any removal. Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal removed
    ``spans`` (zero-based word indices, end exclusive) and ``text``, the remaining words joined
    by spaces.

    Null text is treated as empty. Repeats within a single document are kept. Rows are deduplicated
    by id, keeping the greatest text; rows with a null id are excluded from matching and keep all
    their words. Other columns are ignored, and empty input produces empty output. Each text is
    processed in full by a single task, regardless of length.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    texts = deduplicate_documents(select_id_and_text(docs))
    repeats = _find_repeated_windows(texts.filter(col("doc_id").isNotNull()), window)
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        partial(_remove_repeated_windows, window), _RESULT_SCHEMA
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word passages found in earlier documents."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


@stored_result
def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    block = (window + 1) // 2
    probe_rule = MatchRule(
        partial(_combine_probes, block), partial(_match_probes, block), np.uint32
    )
    estimated_words = total_bytes(texts) // _TYPICAL_WORD_BYTES
    hits = store(
        find_match_positions(
            texts, partial(_locate_probes, block), probe_rule, estimated_words
        )
    )

    hit_count = hits.agg(F.sum(size("places"))).first()[0] or 0
    extension_rule = MatchRule(_combine_extensions, _seen_earlier, np.uint64)
    locate = partial(_locate_extensions, block, window)
    return find_match_positions(
        texts.join(hits, "doc_id"), locate, extension_rule, 2 * hit_count
    )


def _hash_words(chunk: pa.RecordBatch) -> tuple[TextBuffer, WordSpans, np.ndarray]:
    texts = TextBuffer(chunk["text"])
    words = texts.words()
    return texts, words, texts.hashes(words.starts, words.ends)


def _locate_probes(block: int, chunk: pa.RecordBatch) -> tuple[Occurrences, np.ndarray]:
    """Return all probes. Those at a multiple of ``block`` also serve as index entries."""
    _, words, hashes = _hash_words(chunk)
    text_idx, starts = words.windows(block)
    keys = rolling_hashes(hashes, block)[starts]
    doc_ids = chunk["doc_id"].to_numpy()[text_idx]
    return Occurrences(keys, doc_ids, starts - words.offsets[text_idx]), keys >> 32


def _match_probes(block: int, groups: OccurrenceGroups) -> np.ndarray:
    """Flag probes that match an earlier document's block, along with the matched blocks."""
    is_indexed = groups.place % block == 0
    is_hit = groups.least(groups.doc, is_indexed) < groups.doc
    return is_hit | (is_indexed & (groups.doc < groups.greatest(groups.doc)))


def _combine_probes(
    block: int, groups: OccurrenceGroups
) -> tuple[np.ndarray, np.ndarray]:
    """Flag every occurrence of a frequent block for extension.

    Only the earliest index entry and the latest probe of such a block are forwarded.
    """
    is_indexed = groups.place % block == 0
    is_frequent = groups.size() > _FORWARDED_PER_BLOCK
    is_earliest = groups.one(
        is_indexed & (groups.doc == groups.least(groups.doc, is_indexed))
    )
    is_latest = groups.one(groups.doc == groups.greatest(groups.doc))
    return is_frequent, ~is_frequent | is_earliest | is_latest


def _locate_extensions(
    block: int, window: int, chunk: pa.RecordBatch
) -> tuple[Occurrences, np.ndarray]:
    """Return the windows that contain a matched block."""
    _, words, hashes = _hash_words(chunk)
    max_shift = window - block
    hits = to_chunk_positions(chunk["places"], words.offsets)
    contains_hit = covered(len(hashes) + max_shift, hits, max_shift + 1)[max_shift:]
    text_idx, starts = words.windows(window)
    text_idx = text_idx[contains_hit[starts]]
    starts = starts[contains_hit[starts]]
    doc_ids = chunk["doc_id"].to_numpy()[text_idx]
    occurrences = Occurrences(
        rolling_hashes(hashes, window)[starts],
        doc_ids,
        starts - words.offsets[text_idx],
    )
    return occurrences, rolling_hashes(hashes, window, MIX_B)[starts]


def _seen_earlier(groups: OccurrenceGroups) -> np.ndarray:
    return groups.least(groups.doc) < groups.doc


def _combine_extensions(groups: OccurrenceGroups) -> tuple[np.ndarray, np.ndarray]:
    is_duplicate = _seen_earlier(groups)
    return is_duplicate, groups.one(~is_duplicate)


def _remove_repeated_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts, words, hashes = _hash_words(chunk)
        text_idx = segment_ids(words.counts)
        # A single match represents all identical windows in the same document.
        keys = rolling_hashes(hashes, window)
        keys ^= mix64(text_idx[: len(keys)])
        matched_keys = pa.array(
            keys[to_chunk_positions(chunk["places"], words.offsets)]
        )
        _, starts = words.windows(window)
        is_duplicate = pc.is_in(pa.array(keys[starts]), matched_keys).to_numpy(
            zero_copy_only=False
        )
        is_removed = covered(len(hashes), starts[is_duplicate], window)

        n_removed = segment_sums(is_removed, words.offsets)
        kept_words = texts.cut(words.starts[~is_removed], words.ends[~is_removed]).view(
            pa.string()
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "spans": _maximal_spans(is_removed, text_idx, words),
                "text": pc.binary_join(
                    list_array(
                        kept_words, lengths_to_offsets(words.counts - n_removed)
                    ),
                    " ",
                ),
            }
        )


def _maximal_spans(
    is_removed: np.ndarray, text_idx: np.ndarray, words: WordSpans
) -> pa.Array:
    run_offsets = start_mask_to_offsets(changes(is_removed) | changes(text_idx))
    is_span = is_removed[run_offsets[:-1]]
    starts = run_offsets[:-1][is_span]
    ends = run_offsets[1:][is_span]
    text_offsets = words.offsets[text_idx[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return list_array(spans, np.searchsorted(starts, words.offsets))
