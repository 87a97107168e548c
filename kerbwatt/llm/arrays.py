"""Vectorized NumPy helpers for text batches: byte buffers, word spans and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the bijective SplitMix64 mixer."""
    bits = values.astype(np.uint64)
    bits += GOLDEN
    bits ^= bits >> 30
    bits *= MIX_A
    bits ^= bits >> 27
    bits *= MIX_B
    bits ^= bits >> 31
    return bits


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, starting at zero and ending at the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def start_mask_to_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask of segment starts to segment offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def non_singleton_mask(is_start: np.ndarray) -> np.ndarray:
    """Given a mask of segment starts, mark the elements in segments of length two or more."""
    is_singleton = is_start.copy()
    is_singleton[:-1] &= is_start[1:]
    return ~is_singleton


def duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once, grouped by key."""
    order = np.argsort(keys)
    return order[non_singleton_mask(changes(keys[order]))]


def covered(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions covered by any window with the given starts and width."""
    mask = np.zeros(size, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of an array as an Arrow binary array, without copying the data."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of an array as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size is at most ``limit`` plus one item."""
    boundaries = start_mask_to_offsets(changes(lengths_to_offsets(sizes)[:-1] // limit))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``limit`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


class WordSpans(NamedTuple):
    """Byte ranges of all words in a batch, with the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word n-gram in a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return segment_ids(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )


class TextBuffer:
    """A contiguous byte buffer holding an Arrow column, which must not contain nulls."""

    def __init__(self, column: pa.Array) -> None:
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.offsets = offsets - offsets[0]
        size = self.offsets[-1]
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(data or b"", np.uint8, size, offsets[0])
        self.data = padded[:size]
        # Strided view of the eight bytes starting at each position, as a little-endian uint64.
        self.eights = np.ndarray(size + 1, "<u8", padded, strides=(1,))

    def words(self) -> WordSpans:
        """Return the spans of words delimited by ASCII whitespace."""
        is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash byte ranges of any length, eight bytes at a time."""
        lengths = ends - starts
        sums = mix64(self.eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_ranges = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_ranges] - 1) // 8
        range_ids = np.repeat(long_ranges, num_tail_blocks)
        block_offsets = 8 * concat_ranges(1, num_tail_blocks)
        tail_blocks = (
            self.eights[starts[range_ids] + block_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - block_offsets, 8)]
        )
        np.add.at(
            sums, range_ids, mix64(mix64(tail_blocks) + block_offsets.view(np.uint64))
        )
        return mix64(sums + lengths.view(np.uint64))

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Copy byte ranges into an Arrow binary column."""
        return binary_array(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )


def rolling_hashes(
    hashes: np.ndarray, width: int, base: np.uint64 = MIX_A
) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. Another odd ``base`` gives an unrelated hash."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= base
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
