"""Byte-pair encoding (BPE) of words that are first split at boundaries no merge can cross.

If two bytes are never adjacent inside any token, no merge can ever join them, regardless of
context. Splitting there gives fragments that can be encoded independently and concatenated, with
exactly the result of encoding the whole word. Fragments are shorter than words and repeat more.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbwatt.llm.arrays import (
    TextBuffer,
    binary_array,
    start_mask_to_offsets,
    list_array,
    lengths_to_offsets,
    segment_sums,
)

_NO_MERGE = np.iinfo(np.int32).max
# Fragments up to this length use vectorized merging; longer ones are merged one by one with a heap.
_SHORT_FRAGMENT = 48


def byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if printable, else the next one from U+0100 on."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(b) if chr(b).isprintable() and b != 32 else chr(next(fallback_code_points))
        for b in range(256)
    ]


class Merges:
    """The vocabulary and merge table of a byte-level BPE model, from its JSON description."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = byte_alphabet()
        self.byte_of = np.zeros(max(map(ord, alphabet)) + 1, np.uint8)
        self.byte_of[list(map(ord, alphabet))] = np.arange(256)
        self.inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self.final_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )

        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in rules], np.int64
        )
        self.merged_ids = np.array([vocabulary[a + b] for a, b in rules], np.int32)

        # Whether each byte pair occurs inside a token, and whether it ends a word-final token.
        self.joinable = np.zeros((2, 256, 256), bool)
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        for token in vocabulary:
            token_bytes = [char_to_byte[char] for char in token if char in char_to_byte]
            self.joinable[0, token_bytes[:-1], token_bytes[1:]] = True
            stem = token_bytes[: len(token_bytes) - len(suffix)]
            if token.endswith(suffix) and len(stem) > 1:
                self.joinable[1, stem[-2], stem[-1]] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words in the byte alphabet. Return flat token ids and word offsets."""
        data = self.byte_of[
            np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        is_final = np.zeros(len(data), np.uint8)
        is_final[offsets[1:] - 1] = 1
        symbols = np.where(is_final, self.final_ids[data], self.inner_ids[data])

        is_fragment_start = np.ones(len(data), bool)
        is_fragment_start[1:] = ~self.joinable[is_final[1:], data[:-1], data[1:]]
        is_fragment_start[offsets[:-1]] = True
        fragment_offsets = start_mask_to_offsets(is_fragment_start)
        fragments = binary_array(symbols, fragment_offsets).dictionary_encode()
        distinct = TextBuffer(fragments.dictionary)
        encoded = self._merge(distinct.data.view(np.int32), distinct.offsets // 4)
        encoded = encoded.take(fragments.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(fragment_offsets, offsets)],
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(rank < 0, _NO_MERGE, rank)

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply merges within fragments, in place. The right symbol of a merged pair becomes -1."""
        lengths = np.diff(offsets)
        is_short = lengths <= _SHORT_FRAGMENT
        short_positions = np.flatnonzero(np.repeat(is_short, lengths))
        self._merge_together(symbols, short_positions, lengths[is_short])
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            symbols[start:end] = self._merge_alone(symbols[start:end])
        return list_array(
            symbols[symbols >= 0],
            lengths_to_offsets(segment_sums(symbols >= 0, offsets)),
        )

    def _merge_together(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge the leftmost lowest-rank pair of every active fragment in each vectorized pass."""
        ranks = self._ranks(symbols[positions], symbols[np.roll(positions, -1)])
        ranks[lengths_to_offsets(lengths)[1:] - 1] = _NO_MERGE
        while len(positions):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), offsets[:-1]
            )
            active = best >> 32 < _NO_MERGE
            left = best[active] & 0xFFFFFFFF
            symbols[positions[left]], symbols[positions[left + 1]] = (
                self.merged_ids[ranks[left]],
                -1,
            )

            ranks[left] = _NO_MERGE
            prev = left[left > offsets[:-1][active]] - 1
            ranks[prev] = self._ranks(
                symbols[positions[prev]], symbols[positions[prev + 1]]
            )
            inner = left[left + 2 < offsets[1:][active]]
            ranks[inner] = self._ranks(
                symbols[positions[inner]], symbols[positions[inner + 2]]
            )

            keep_mask = np.repeat(active, lengths)
            keep_mask[left + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[active] - 1

    def _merge_alone(self, fragment: np.ndarray) -> list[int]:
        symbols, size = fragment.tolist(), len(fragment)
        ranks = [*self._ranks(fragment[:-1], fragment[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right] = int(self.merged_ids[rank]), -1
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            ranks[pos] = ranks[right] = _NO_MERGE
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = symbols[left] << 32 | symbols[next_pos[left]]
                    ranks[left] = (
                        self.pairs.get_loc(pair) if pair in self.pairs else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, ranks[left] << 32 | left)
        return symbols
