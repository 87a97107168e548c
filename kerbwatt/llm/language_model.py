"""Score documents with a hashed maximum-entropy language model trained on the corpus.

A token is either an ASCII-lowercased word delimited by ASCII whitespace, or an end-of-text marker.
The most frequent tokens get dedicated symbols. All other tokens are bucketed into shared symbols by
suffix, and split each symbol's probability according to their counts:

    P(token | history) = P(class | history) P(symbol | class, history) P(token | symbol)

This keeps the weights at a fixed size so they can be broadcast, while the full vocabulary, which
grows with the corpus, remains a DataFrame. Tokens are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from kerbwatt.llm.arrays import (
    LOW_BYTE_MASKS,
    TextBuffer,
    start_mask_to_offsets,
    changes,
    iter_chunks,
    list_array,
    mix64,
    lengths_to_offsets,
    segment_sums,
)
from kerbwatt.llm.maxent import Weights
from kerbwatt.llm.sampling import sample_by_hash
from kerbwatt.llm.scratch import short_lived_shuffles, store, stored_result
from kerbwatt.llm.skew import lookup
from kerbwatt.llm.tables import select_id_and_text, read_documents

SMOOTHING = 0.5
_SUFFIX_BYTES = 3
# Tokens whose counts differ by less than this factor may rank in either order.
_RANK_RATIO = 1.02
_TABLE_PARTS = 64
_FAN_IN = 256
# An out-of-lexicon token that occurs more often than this in one chunk could be a hot join key.
_RARE_TOKEN_COUNT = 16


class Tokens(NamedTuple):
    """A tokenized chunk: per-token ``hash`` and suffix hash (``ending``), per-text ``count``."""

    hash: np.ndarray
    ending: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> Tokens:
        """Tokenize texts, appending an empty word to each as its end-of-text token."""
        texts = TextBuffer(pc.ascii_lower(chunk["text"]))
        words = texts.words()
        starts, ends = (np.insert(bounds, words.offsets[1:], 0) for bounds in words[:2])
        suffix_starts = np.maximum(ends - _SUFFIX_BYTES, starts)
        suffixes = (
            mix64(texts.eights[suffix_starts] & LOW_BYTE_MASKS[ends - suffix_starts])
            >> 48
        )
        hashes = texts.hashes(starts, ends)
        return cls(hashes.view(np.int64), suffixes.view(np.int64), words.counts + 1)


class Lexicon(NamedTuple):
    """The most frequent tokens with their counts, most frequent first."""

    tokens: pd.Index
    counts: np.ndarray
    own_symbols: int
    shared_symbols: int

    def encode(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and frequency rank (-1 if it is not in the lexicon)."""
        rank = self.tokens.get_indexer(tokens.hash)
        shared_symbol = self.own_symbols + tokens.ending % self.shared_symbols
        return (
            np.where((rank >= 0) & (rank < self.own_symbols), rank, shared_symbol),
            rank,
        )


class LanguageModel(NamedTuple):
    """A trained model. ``mass`` holds the smoothed token count for each symbol."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    mass: np.ndarray
    weights: Weights


def train_language_model(
    docs: DataFrame,
    classes: int = 32,
    table_rows: int = 1 << 16,
    exchanges: int = 3,
    lexicon_size: int = 1 << 18,
) -> LanguageModel:
    """Train on every token of every row with one epoch of distributed gradient descent.

    The epoch is split into ``exchanges`` rounds. In each round, all tasks start from the same
    weights and train on their own partition, then their updates are merged. The model has
    ``classes`` classes of ``classes`` symbols each, and ``table_rows * classes`` weights. Tasks
    also keep the ``lexicon_size`` most frequent tokens in memory, which avoids joining on them and
    does not affect the model. The weights vary slightly with the input partitioning. Null text is
    treated as empty, duplicate rows are all counted, and empty input produces a uniform model.
    """
    if classes < 2 or classes % 2 or exchanges < 1:
        raise ValueError("classes must be an even number, and exchanges at least one")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    token_counts = texts.mapInArrow(_count_tokens, "token long, ending int, count long")
    agg_exprs = F.min("ending").alias("ending"), F.sum("count").alias("count")
    vocabulary = store(token_counts.groupBy("token").agg(*agg_exprs))

    n_symbols = classes**2
    rarity = -floor(log(_RANK_RATIO, "count"))
    top = sample_by_hash(
        vocabulary, max(lexicon_size, n_symbols // 2), col("token"), rarity
    ).toArrow()
    n_own = min(n_symbols // 2, len(top))
    tokens = pd.Index(top["token"].to_numpy())
    lexicon = Lexicon(tokens, top["count"].to_numpy(), n_own, n_symbols - n_own)

    # Reserve probability mass for one unseen token in every shared symbol.
    mass = (
        np.concatenate([lexicon.counts[:n_own], np.zeros(n_symbols - n_own)])
        + SMOOTHING
    )
    shared_symbol = (n_own + col("ending") % lexicon.shared_symbols).alias("symbol")
    stats = vocabulary.groupBy(shared_symbol).agg(
        F.sum("count").alias("n"), F.count("*").alias("v")
    )
    stats = stats.collect()
    for symbol, n_tokens, n_distinct in stats:
        mass[symbol] += n_tokens + SMOOTHING * n_distinct
    np.subtract.at(
        mass,
        n_own + top["ending"][:n_own].to_numpy() % lexicon.shared_symbols,
        mass[:n_own],
    )

    weights = Weights.untrained(table_rows, mass.reshape(classes, classes))
    for round_idx in range(exchanges):
        shard = texts.where(pmod(xxhash64("doc_id"), lit(exchanges)) == round_idx)
        updates = shard.mapInArrow(
            partial(_train_partition, lexicon, weights), "part int, evidence binary"
        )
        with short_lived_shuffles(spark):
            weights = weights.with_evidence(
                _tree_aggregate_updates(updates, (table_rows, classes + 1))
            )
    n_tokens = sum(row.n for row in stats)
    n_distinct = sum(row.v for row in stats)
    return LanguageModel(vocabulary, n_tokens, n_distinct, lexicon, mass, weights)


@stored_result
def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text under the model. ``base_score`` is the same
    under the unigram model (c + 0.5) / (N + 0.5 (V + 1)), and ``n_known`` counts tokens with c > 0.

    Null text is treated as empty and has only the end-of-text token. Each input row produces one
    output row, regardless of text length or null or duplicate ids. Other columns are ignored, and
    empty input returns no rows.
    """
    score_fn = partial(_score_batches, model.lexicon, model.mass, model.weights)
    schema = (
        "doc_id long, n_tokens long, n_listed long, listed_logs double, context double,"
        " scarce array<long>, crowded array<long>"
    )
    scored = select_id_and_text(docs).mapInArrow(score_fn, schema)
    scored = store(scored.withColumn("row", monotonically_increasing_id()))

    token_counts = _out_of_lexicon_counts(
        scored, model.vocabulary.select("token", "count")
    )
    rare_stats = token_counts.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(col("count") + SMOOTHING)).alias("rare_logs"),
    )
    n_known = col("n_listed") + coalesce("n_rare", lit(0))
    oov_log_counts = (col("n_tokens") - n_known) * log10(SMOOTHING)
    log_counts = col("listed_logs") + coalesce("rare_logs", lit(0.0)) + oov_log_counts
    normalizer = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - col("n_tokens") * log10(normalizer)).alias("base_score"),
        (log_counts + col("context")).alias("score"),
    )


def is_held_out() -> Column:
    """Select a 20% holdout set by the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and score all of them."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.where(~is_held_out()))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _out_of_lexicon_counts(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``row`` and training ``count`` for each occurrence of a known, out-of-lexicon token.

    Only hot keys are salted. Salting the long tail would replicate a vocabulary entry for nearly
    every occurrence, and shuffle all those copies three times.
    """
    rare_tokens, hot_tokens = (
        scored.select("row", explode(name).alias("token"))
        for name in ("scarce", "crowded")
    )
    hot_counts = lookup(hot_tokens, vocabulary, "token", ["row"])
    return rare_tokens.join(vocabulary, "token").unionByName(hot_counts)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk)
        order = np.argsort(tokens.hash)
        offsets = start_mask_to_offsets(changes(tokens.hash[order]))
        first_idx = order[offsets[:-1]]
        token = tokens.hash[first_idx]
        suffix = tokens.ending[first_idx].astype(np.int32)
        yield pa.record_batch(
            {"token": token, "ending": suffix, "count": np.diff(offsets)}
        )


def _train_partition(
    lexicon: Lexicon, start: Weights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights = start.copy()
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk)
        weights.descend(lexicon.encode(tokens)[0], tokens.count)
    parts = np.array_split(weights.evidence_since(start), _TABLE_PARTS)
    yield _build_update_batch(
        {part_id: part for part_id, part in enumerate(parts) if part.any()}
    )


def _build_update_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array([part.tobytes() for part in parts.values()], pa.binary())
    return pa.record_batch(
        {"part": pa.array(list(parts), pa.int32()), "evidence": values}
    )


def _sum_update_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for part_id, values in zip(batch["part"].to_pylist(), batch["evidence"]):
            sums[part_id] = sums.get(part_id, 0) + np.frombuffer(
                values.as_buffer(), np.float32
            )
    yield _build_update_batch(sums)


def _tree_aggregate_updates(evidence: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum task updates per part with a tree aggregation, so the driver collects only one table."""
    n_branches = evidence.rdd.getNumPartitions()
    while n_branches > 1:
        n_branches = -(-n_branches // _FAN_IN)
        branch = pmod(xxhash64("evidence"), lit(n_branches))
        evidence = evidence.repartition("part", branch).mapInArrow(
            _sum_update_parts, evidence.schema
        )
    total = np.zeros(shape, np.float32)
    parts = np.array_split(total, _TABLE_PARTS)
    for part_id, values in evidence.collect():
        parts[part_id] += np.frombuffer(values, np.float32).reshape(-1, shape[1])
    return total


def _score_batches(
    lexicon: Lexicon,
    mass: np.ndarray,
    weights: Weights,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores. Counts for out-of-lexicon tokens are added by a later join."""
    weights = weights.copy()
    log_counts = np.append(np.log10(lexicon.counts + SMOOTHING), 0)
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk)
        symbols, rank = lexicon.encode(tokens)
        offsets = lengths_to_offsets(tokens.count)
        context = (
            weights.log10_probabilities(symbols, tokens.count) - np.log10(mass)[symbols]
        )
        out_of_lexicon = np.flatnonzero(rank < 0)
        codes = pd.factorize(tokens.hash[out_of_lexicon])[0]
        is_rare = np.bincount(codes)[codes] <= _RARE_TOKEN_COUNT
        rare_tokens, hot_tokens = (
            list_array(tokens.hash[positions], np.searchsorted(positions, offsets))
            for positions in (out_of_lexicon[is_rare], out_of_lexicon[~is_rare])
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.count,
                "n_listed": segment_sums(rank >= 0, offsets),
                "listed_logs": segment_sums(log_counts[rank], offsets, float),
                "context": segment_sums(context, offsets, float),
                "scarce": rare_tokens,
                "crowded": hot_tokens,
            }
        )
