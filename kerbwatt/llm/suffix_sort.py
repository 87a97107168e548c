"""Per-task suffix bucketing and sorting for suffix-array deduplication."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbwatt.llm.arrays import (
    LOW_BYTE_MASKS,
    MIX_A,
    TextBuffer,
    start_mask_to_offsets,
    changes,
    non_singleton_mask,
    mix64,
    concat_ranges,
)

_SEGMENT_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
MAX_DEPTH = 1 << 16


class SuffixRuns(NamedTuple):
    """Runs of ``count`` consecutive suffixes from ``start`` sharing a minimizer at ``anchor``."""

    bucket: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def qgram_size(depth: int) -> int:
    """Choose q so that q-grams rarely match by chance but are still shared by adjacent suffixes."""
    return max(1, 3 * depth // 8)


def bucket_runs(texts: TextBuffer, depth: int) -> SuffixRuns:
    """Bucket each suffix of at least ``depth`` bytes by its minimizer.

    The minimizer is the q-gram with the smallest hash in the first ``depth`` bytes. Suffixes that
    share this prefix get the same bucket, with the minimizer at the same offset.
    """
    empty_runs = SuffixRuns(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    return SuffixRuns(
        *map(np.concatenate, zip(empty_runs, *_runs_by_segment(texts, depth)))
    )


def _runs_by_segment(texts: TextBuffer, depth: int) -> Iterator[SuffixRuns]:
    q = qgram_size(depth)
    suffix_count = len(texts.data) - depth + 1
    for low in range(0, suffix_count, _SEGMENT_SIZE):
        high = min(low + _SEGMENT_SIZE, suffix_count)
        hashes = _qgram_hashes(texts, low, high - low + depth - q, q)
        text_starts = np.clip(texts.offsets[:-1], low, high)
        starts = concat_ranges(
            text_starts,
            np.clip(texts.offsets[1:] - depth + 1, text_starts, high) - text_starts,
        )
        anchors = _sliding_argmin(hashes, depth - q + 1)[starts - low]
        run_offsets = start_mask_to_offsets(changes(anchors))
        anchors = anchors[run_offsets[:-1]]
        yield SuffixRuns(
            mix64(hashes[anchors]),
            starts[run_offsets[:-1]],
            np.diff(run_offsets),
            anchors + low,
        )


def _qgram_hashes(texts: TextBuffer, start: int, count: int, q: int) -> np.ndarray:
    last_offset = max(q - 8, 0)
    partial_hashes = mix64(
        texts.eights[start : start + count + last_offset] & LOW_BYTE_MASKS[min(q, 8)]
    )
    hashes = partial_hashes[last_offset:].copy()
    for offset in range(0, last_offset, 8):
        hashes *= MIX_A
        hashes += partial_hashes[offset : offset + count]
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).view(np.int64)


def refine_buckets(texts: TextBuffer, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes using bucket-pointer refinement.

    Suffixes are first bucketed by their leading 8 bytes, and each stores a pointer to its bucket's
    position in the suffix array. Buckets with multiple suffixes are split by sorting on the
    pointers at a later offset. Those pointers are already refined, so each pass doubles the sorted
    depth without rereading the text. The last offset is reduced to reach exactly ``depth``.

    Returns a pointer for each byte position. For suffixes with at least ``depth`` bytes left in
    their text, comparing pointers is equivalent to comparing those first ``depth`` bytes.
    """
    suffix_lengths = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(
        len(texts.data)
    )
    suffix_lengths = suffix_lengths.astype(np.int32)
    sorted_depth = min(8, depth)
    suffixes = np.flatnonzero(suffix_lengths >= sorted_depth)
    keys = texts.eights[suffixes].byteswap() >> (64 - 8 * sorted_depth)
    slots = np.arange(len(suffixes), dtype=np.int32)
    pointers = np.zeros(len(suffix_lengths), np.int32)
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = changes(keys[order])
        bucket_starts = np.maximum.accumulate(slots * is_bucket_start)
        pointers[suffixes] = bucket_starts
        if sorted_depth == depth:
            return pointers
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        tied_idx = np.flatnonzero(
            non_singleton_mask(is_bucket_start)
            & (suffix_lengths[suffixes] >= sorted_depth)
        )
        suffixes = suffixes[tied_idx]
        slots = slots[tied_idx]
        keys = (
            bucket_starts[tied_idx].astype(np.int64) << 32 | pointers[suffixes + offset]
        )
