"""BagMinHash signatures (Ertl, 2018) for bags (multisets) of word shingles.

An element of weight w covers the first w levels of a discrete weight axis, and each level has a
unit-rate Poisson process seeded by the element. Each point is assigned to a random component, and
the signature stores each component's minimum arrival time. Two bags match in a component if and
only if the earliest point of their union is on a level that both cover. The probability of this is
sum(min weights) / sum(max weights), their weighted Jaccard similarity.

Levels are not iterated individually. They form a binary hierarchy ({1}, {2}, {3, 4}, {5..8}, ...)
in which each node runs the merged process of its levels, and a point's random bits determine its
level. A process stops once its time reaches the maximum value in the bag's signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from kerbwatt.llm.arrays import (
    GOLDEN,
    TextBuffer,
    start_mask_to_offsets,
    changes,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    rolling_hashes,
)

_MATRIX_CELLS = 1 << 22


class Bags(NamedTuple):
    """``count`` bags as parallel arrays of ``bag`` index, distinct ``element`` hash and ``weight``."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    count: int

    def sizes(self) -> np.ndarray:
        return np.bincount(self.bag, self.weight, self.count).astype(np.int64)


def shingle_hashes(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the shingle count per text.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = texts.words()
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = texts.hashes(
        words.starts, words.ends
    )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return (
        rolling_hashes(padded_hashes, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ],
        counts,
    )


def shingle_bags(texts: TextBuffer, width: int) -> Bags:
    """Build a bag of shingles for each text, weighted by their frequency in that text."""
    hashes, counts = shingle_hashes(texts, width)
    bag_ids = segment_ids(counts)
    keys = hashes ^ mix64(bag_ids)
    order = np.argsort(keys)
    group_offsets = start_mask_to_offsets(changes(keys[order]))
    weights = np.zeros(len(keys), np.int64)
    weights[order[group_offsets[:-1]]] = np.diff(group_offsets)
    return Bags(
        bag_ids[weights > 0], hashes[weights > 0], weights[weights > 0], len(counts)
    )


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Return the exact weighted Jaccard similarity of same-index bags, or 0 if both are empty."""
    keys = [bags.element ^ mix64(bags.bag) for bags in (left, right)]
    _, left_indices, right_indices = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    min_weights = np.minimum(left.weight[left_indices], right.weight[right_indices])
    overlap = np.bincount(left.bag[left_indices], min_weights, left.count)
    return overlap / np.maximum(left.sizes() + right.sizes() - overlap, 1)


def pairwise_overlaps(left: Bags, right: Bags) -> np.ndarray:
    """Return the exact multiset intersection size for every pair of left and right bags.

    Multiplies indicator matrices with one column per (element, level) pair found on both sides.
    """
    sides = left, right
    level_keys = [
        mix64(np.repeat(b.element, b.weight) + mix64(concat_ranges(0, b.weight)))
        for b in sides
    ]
    shared_keys = pd.Index(
        np.intersect1d(*map(pd.unique, level_keys), assume_unique=True)
    )
    coordinates = [
        (np.repeat(b.bag, b.weight), shared_keys.get_indexer(keys))
        for b, keys in zip(sides, level_keys)
    ]
    block_width = max(
        min(len(shared_keys), _MATRIX_CELLS // (left.count + right.count + 1)), 1
    )
    overlaps = np.zeros((left.count, right.count), np.int32)
    for start in range(0, len(shared_keys), block_width):
        blocks = [np.zeros((bags.count, block_width), np.float32) for bags in sides]
        for block, (rows, columns) in zip(blocks, coordinates):
            in_block = (columns >= start) & (columns < start + block_width)
            block[rows[in_block], columns[in_block] - start] = 1
        overlaps += (blocks[0] @ blocks[1].T).astype(np.int32)
    return overlaps


def minhash_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Return ``num_components`` minimum arrival times per bag, all infinite for an empty bag."""
    node_counts = np.frexp(bags.weight - 1)[1] + 1
    element_ids = segment_ids(node_counts)
    node_ids = concat_ranges(0, node_counts)
    levels_below = (1 << node_ids) >> 1
    rates = np.maximum(levels_below, 1)
    coverage = (bags.weight[element_ids] - levels_below) / rates
    bag_ids, times = bags.bag[element_ids], np.zeros(len(element_ids))
    rng_state = mix64(bags.element[element_ids] + node_ids.view(np.uint64))

    signatures = np.full((bags.count, num_components), np.inf)
    signature_max = np.full(bags.count, np.inf)
    while len(rng_state):
        rng_state += GOLDEN
        bits = mix64(rng_state)
        times -= np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53) / rates
        bits = mix64(bits)
        component_ids = ((bits & 0xFFFFFFFF) * num_components >> 32).view(np.int64)
        on_covered_level = (bits >> 32).view(np.int64) * 2.0**-32 < coverage
        points = np.where(on_covered_level, times, np.inf)
        np.minimum.at(
            signatures.reshape(-1), bag_ids * num_components + component_ids, points
        )
        active_bags = bag_ids[changes(bag_ids)]
        signature_max[active_bags] = signatures[active_bags].max(axis=1)
        active_indices = np.flatnonzero(times < signature_max[bag_ids])
        bag_ids, times, rng_state, rates, coverage = (
            a[active_indices] for a in (bag_ids, times, rng_state, rates, coverage)
        )
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each, salted by position."""
    bits = signatures.view(np.uint64) ^ mix64(np.arange(signatures.shape[1]))
    return (
        mix64(bits).reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )
