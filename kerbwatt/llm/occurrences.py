"""Group occurrences by key, for workloads with roughly one occurrence per word.

One row per occurrence would make the shuffle many times larger than the corpus. Occurrences are
therefore shuffled as packed arrays, one row per text chunk and shard of the key space. The shard
count is chosen to keep each shard near ``SHARD_OCCURRENCES``. Matches are shuffled back in the
same format, sharded by document.

Hot keys do not cause skew. Each rule has a combiner that resolves most occurrences locally and
forwards only a few, both before the shuffle and whenever a shard's buffer fills.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbwatt.llm.arrays import (
    TextBuffer,
    binary_array,
    start_mask_to_offsets,
    changes,
    iter_chunks,
    list_array,
    mix64,
    duplicate_indices,
)

SHARD_OCCURRENCES = 1_000_000
_PACKED_SCHEMA = "shard int, settled boolean, key binary, doc binary, place binary"


class Occurrences(NamedTuple):
    """Hashed keys, each with its document id and position within that document."""

    key: np.ndarray
    doc: np.ndarray
    place: np.ndarray

    def take(self, index: np.ndarray) -> Occurrences:
        return Occurrences(*(column[index] for column in self))


class OccurrenceGroups:
    """Occurrences with duplicate keys, grouped by key. Methods return one value per occurrence."""

    def __init__(self, occurrences: Occurrences) -> None:
        self.index = duplicate_indices(occurrences.key)
        key, self.doc, self.place = occurrences.take(self.index)
        offsets = start_mask_to_offsets(changes(key))
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)

    def size(self) -> np.ndarray:
        return np.repeat(self._sizes, self._sizes)

    def least(self, values: np.ndarray, mask: np.ndarray | bool = True) -> np.ndarray:
        values = np.where(mask, values, np.iinfo(values.dtype).max)
        return np.repeat(np.minimum.reduceat(values, self._starts), self._sizes)

    def greatest(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(np.maximum.reduceat(values, self._starts), self._sizes)

    def one(self, mask: np.ndarray | bool = True) -> np.ndarray:
        """Flag a single occurrence per group among those selected by ``mask``."""
        return self.index == self.least(self.index, mask)


class MatchRule(NamedTuple):
    """Defines which occurrences of a key count as matches. A key that occurs once never matches.

    ``combine`` receives partial groups and returns masks of the matches and of the occurrences to
    forward. ``decide`` receives all forwarded occurrences and returns a mask of the matches. A
    narrow ``key_type`` saves bytes at the cost of a few false positives.
    """

    combine: Callable[[OccurrenceGroups], tuple[np.ndarray, np.ndarray]]
    decide: Callable[[OccurrenceGroups], np.ndarray]
    key_type: type


# Matches every occurrence whose key may be duplicated anywhere in the input.
POSSIBLY_SHARED = MatchRule(
    combine=lambda groups: (groups.size() > 1, groups.one()),
    decide=lambda groups: groups.size() > 1,
    key_type=np.uint32,
)

Locator = Callable[[pa.RecordBatch], tuple[Occurrences, np.ndarray]]


def find_match_positions(
    texts: DataFrame, locator: Locator, rule: MatchRule, expected: int
) -> DataFrame:
    """Return ``doc_id`` and distinct match positions (``places``) for documents with any match.

    ``locator`` returns a chunk's occurrences and a shard hash for each, which must use different
    hash bits from the key. ``expected`` is the approximate total number of occurrences.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(num_partitions, expected // SHARD_OCCURRENCES + 1)
    buffer_size = 2 * SHARD_OCCURRENCES

    def pack_by_document(matches: Occurrences) -> pa.RecordBatch:
        without_keys = matches._replace(key=np.zeros_like(matches.key))
        return _pack(without_keys, mix64(matches.doc) % num_shards, rule, settled=True)

    def shard_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            occurrences, shard_hashes = locator(chunk)
            settled, forwarded = _combine(occurrences, rule)
            yield pack_by_document(occurrences.take(settled))
            yield _pack(
                occurrences.take(forwarded),
                shard_hashes[forwarded] % num_shards,
                rule,
                settled=False,
            )

    def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, remaining_capacity = [], buffer_size
        for batch in batches:
            is_settled = batch["settled"].to_numpy(zero_copy_only=False)
            yield batch.filter(is_settled)
            buffered.append(_unpack(batch.filter(~is_settled), rule))
            remaining_capacity -= len(buffered[-1].key)
            if remaining_capacity < 0:
                occurrences = _concatenate(buffered)
                settled, forwarded = _combine(occurrences, rule)
                yield pack_by_document(occurrences.take(settled))
                buffered = [occurrences.take(forwarded)]
                remaining_capacity = buffer_size
        occurrences = _concatenate(buffered)
        groups = OccurrenceGroups(occurrences)
        yield pack_by_document(occurrences.take(groups.index[rule.decide(groups)]))

    def aggregate_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _group_by_document(
            _concatenate([_unpack(batch, rule) for batch in batches])
        )

    matches = (
        texts.mapInArrow(shard_by_key, _PACKED_SCHEMA)
        .groupBy("shard")
        .applyInArrow(match_shard, _PACKED_SCHEMA)
    )
    return matches.groupBy("shard").applyInArrow(
        aggregate_positions, "doc_id long, places array<int>"
    )


def to_chunk_positions(places: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert each text's list of positions, which may be null, to chunk-relative positions."""
    counts = places.value_lengths().fill_null(0).to_numpy()
    return places.flatten().to_numpy() + np.repeat(offsets[:-1], counts)


def _combine(
    occurrences: Occurrences, rule: MatchRule
) -> tuple[np.ndarray, np.ndarray]:
    groups = OccurrenceGroups(occurrences)
    settled, should_forward = rule.combine(groups)
    forwarded = np.ones(len(occurrences.key), bool)
    forwarded[groups.index] = should_forward
    return groups.index[settled], forwarded


def _concatenate(parts: list[Occurrences]) -> Occurrences:
    return Occurrences(*map(np.concatenate, zip(*parts)))


def _field_dtypes(rule: MatchRule) -> dict[str, type]:
    return {"key": rule.key_type, "doc": np.int64, "place": np.int32}


def _pack(
    occurrences: Occurrences, shard: np.ndarray, rule: MatchRule, settled: bool
) -> pa.RecordBatch:
    # A stable sort keeps each document's occurrences together, which compresses well.
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    offsets = start_mask_to_offsets(changes(shard[order]))
    shard_ids = shard[order[offsets[:-1]]].astype(np.int32)
    columns = {
        name: binary_array(getattr(occurrences, name).astype(dtype)[order], offsets)
        for name, dtype in _field_dtypes(rule).items()
    }
    return pa.record_batch(
        {"shard": shard_ids, "settled": np.full(len(shard_ids), settled), **columns}
    )


def _unpack(batch: pa.RecordBatch, rule: MatchRule) -> Occurrences:
    return Occurrences(
        *(
            TextBuffer(batch[name]).data.view(dtype)
            for name, dtype in _field_dtypes(rule).items()
        )
    )


def _group_by_document(occurrences: Occurrences) -> pa.RecordBatch:
    occurrences = occurrences.take(np.lexsort((occurrences.place, occurrences.doc)))
    _, doc_ids, positions = occurrences.take(
        changes(occurrences.doc) | changes(occurrences.place)
    )
    offsets = start_mask_to_offsets(changes(doc_ids))
    return pa.record_batch(
        {"doc_id": doc_ids[offsets[:-1]], "places": list_array(positions, offsets)}
    )
