"""Quality rules: fixed limits on length and repetition, then an isolation forest on statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, ceil, col, greatest, lit, xxhash64

from kerbwatt.llm.arrays import (
    TextBuffer,
    WordSpans,
    changes,
    iter_chunks,
    covered,
    is_space,
    mix64,
    duplicate_indices,
    rolling_hashes,
    segment_sums,
)
from kerbwatt.llm.isolation_forest import IsolationForest
from kerbwatt.llm.sampling import sample_by_hash
from kerbwatt.llm.scratch import store, stored_result
from kerbwatt.llm.tables import select_id_and_text, read_corpus_table, read_documents

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
UNCALIBRATED_THRESHOLD = 0.75
MIN_GOOD_ROWS = 32
_SCORE_STEPS = 10_000
_SHORT_WORD_BYTES = 3

_BYTES = np.arange(256)
_IS_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_IS_LETTER = _IS_CAPITAL | _IS_CAPITAL[_BYTES ^ 0x20] | (_BYTES >= 0xC0)
# The bytes that each character statistic counts. A code point is counted by its first byte.
_COUNTED_BYTES = {
    "word_chars": ~is_space(_BYTES) & (_BYTES & 0xC0 != 0x80),
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "n_letters": _IS_LETTER,
    "n_capitals": _IS_CAPITAL,
}
_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
    "n_alphabetic_words",
    "n_short_words",
)
# Isolation forest features, as (numerator, denominator) pairs of statistics.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_alphabetic_words", "n_words"),
    ("n_short_words", "n_words"),
)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Compute the statistics used by the quality rules over each row's full text.

    Words are split on ASCII whitespace, and lines on line feeds. Returns ``doc_id``,
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words in a
    trigram that occurs more than once), ``n_letters`` (a to z in either case, and all non-ASCII),
    ``n_capitals``, ``n_alphabetic_words`` (words starting with a letter) and ``n_short_words``
    (alphabetic words of up to three bytes, a proxy for stop words). Null text gives all zeros.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *_STATISTICS))
    return select_id_and_text(docs).mapInArrow(_compute_statistics, schema)


@stored_result
def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    trees: int = 128,
    tree_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``rule_statistics``, ``base_failed``, ``kept`` and ``anomaly_score``.

    A text fails the base rules with under ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` of
    them repeated. Other texts are kept unless their score exceeds the ``threshold`` output column.

    The forest is fitted on a seeded sample of at most ``trees * tree_rows`` rows that pass the base
    rules. It is drawn from those labelled good (``quality`` 1), or from all passing rows if fewer
    than ``MIN_GOOD_ROWS`` are good. The threshold minimizes misclassifications over all labelled
    passing rows, and falls back to ``UNCALIBRATED_THRESHOLD`` unless they include both labels.

    Every row is scored on its own full text, however long, even if its id is null or duplicated.
    Null and empty texts fail. Null labels are ignored, and an id with several labels uses the
    lowest. Other columns are ignored, and empty input gives empty output.
    """
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    fails_base = (n_words < MIN_WORDS) | too_repetitive
    stats = store(rule_statistics(docs).withColumn("base_failed", fails_base))
    is_good = (F.min(col("quality").cast("double")) > 0).alias("good")
    doc_labels = labels.groupBy("doc_id").agg(is_good).dropna()
    passes_base = ~col("base_failed")

    good_stats = stats.filter(passes_base).join(
        doc_labels.filter("good"), "doc_id", "left_semi"
    )
    sample = _sample(good_stats, trees * tree_rows, seed)
    if len(sample) < MIN_GOOD_ROWS:
        sample = _sample(stats.filter(passes_base), trees * tree_rows, seed)
    forest = IsolationForest.fit(sample, trees, tree_rows, seed)

    @arrow_udf("double")
    def score_anomalies(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.score(features.flatten().to_numpy().reshape(-1, len(_RATIOS)))
        )

    scored = store(stats.withColumn("anomaly_score", score_anomalies(_features())))
    threshold = _calibrate_threshold(
        scored.filter(passes_base).join(doc_labels, "doc_id")
    )
    is_kept = passes_base & (col("anomaly_score") <= threshold)
    return scored.select(
        "doc_id",
        *_STATISTICS[:5],
        "base_failed",
        is_kept.alias("kept"),
        "anomaly_score",
        lit(threshold).alias("threshold"),
        *_STATISTICS[5:],
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, with a threshold calibrated on the labelled ones."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return judge_quality(read_documents(spark, data_dir), labels)


def _compute_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = TextBuffer(chunk["text"])
        words = texts.words()
        counts = {
            name: segment_sums(byte_mask.take(texts.data), texts.offsets)
            for name, byte_mask in _COUNTED_BYTES.items()
        }
        counts["n_words"] = words.counts
        is_alphabetic = _IS_LETTER[texts.data[words.starts]]
        is_short = is_alphabetic & (words.ends - words.starts <= _SHORT_WORD_BYTES)
        counts["n_alphabetic_words"] = segment_sums(is_alphabetic, words.offsets)
        counts["n_short_words"] = segment_sums(is_short, words.offsets)
        counts["n_dup_lines"] = _count_repeated_lines(texts, words)
        counts["n_repeat_words"] = _count_repeated_words(texts, words)
        ordered = {name: counts[name] for name in _STATISTICS}
        yield pa.record_batch({"doc_id": chunk["doc_id"], **ordered})


def _count_repeated_lines(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    line_offsets = np.union1d(
        texts.offsets, np.flatnonzero(texts.data == ord("\n")) + 1
    )
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    starts = line_offsets[:-1][has_word]
    ends = line_offsets[1:][has_word]
    text_idx = texts.owner(starts)
    keys = texts.hashes(starts, ends - (texts.data[ends - 1] == ord("\n"))) ^ mix64(
        text_idx
    )
    order = np.argsort(keys)
    duplicate_text_idx = text_idx[order[~changes(keys[order])]]
    return np.bincount(duplicate_text_idx, minlength=len(words.counts))


def _count_repeated_words(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    text_idx, trigram_starts = words.windows(3)
    keys = rolling_hashes(texts.hashes(words.starts, words.ends), 3)[
        trigram_starts
    ] ^ mix64(text_idx)
    return segment_sums(
        covered(len(words.starts), trigram_starts[duplicate_indices(keys)], 3),
        words.offsets,
    )


def _features() -> Column:
    return array(
        *(
            col(numerator) / greatest(denominator, lit(1))
            for numerator, denominator in _RATIOS
        )
    )


def _sample(stats: DataFrame, size: int, seed: int) -> np.ndarray:
    """Sample feature vectors deterministically, regardless of partitioning."""
    hash_col = xxhash64("doc_id", lit(seed)).alias("lot")
    sampled = sample_by_hash(
        store(stats.select(hash_col, _features().alias("features"))), size, col("lot")
    )
    return np.array([row.features for row in sampled.collect()]).reshape(
        -1, len(_RATIOS)
    )


def _calibrate_threshold(labelled: DataFrame) -> float:
    """Find the minimum-error threshold in a histogram of labelled scores. Ties take the median."""
    score_bin = ceil(col("anomaly_score") * _SCORE_STEPS)
    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for is_good, bin_idx, count in (
        labelled.groupBy("good", score_bin).count().collect()
    ):
        histogram[int(is_good), bin_idx] = count
    bad_kept, good_kept = histogram.cumsum(axis=1)
    if not bad_kept[-1] or not good_kept[-1]:
        return UNCALIBRATED_THRESHOLD
    errors = bad_kept + good_kept[-1] - good_kept
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
