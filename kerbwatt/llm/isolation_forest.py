"""Isolation forest anomaly detection: rows isolated by few random splits are anomalous."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def average_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    return 2 * sum(1 / n for n in range(2, num_rows + 1))


class IsolationForest(NamedTuple):
    """Trees in binary heap layout, one per row: node ``n`` has children ``2n`` and ``2n + 1``.

    A node splits ``feature`` at the threshold ``cut``, sampled between the minimum (``low``) and
    maximum (``high``) of its rows. ``length`` is the node's contribution to the path length: one
    for an internal node, or the average path length of its rows for a leaf.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    usual_path: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on a random subsample of up to ``tree_rows`` rows."""
        rng = np.random.default_rng(seed)
        size = min(tree_rows, len(sample))
        shape = (trees, 2 << max(size - 1, 1).bit_length())
        forest = cls(
            feature=np.zeros(shape, np.intp),
            cut=np.full(shape, np.inf),
            low=np.full(shape, -np.inf),
            high=np.full(shape, np.inf),
            length=np.zeros(shape),
            usual_path=average_path_length(size),
        )
        for tree in range(trees):
            forest._grow(
                tree, 1, sample[rng.choice(len(sample), size, replace=False)], rng
            )
        return forest

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        idx = (tree, node)
        can_split = len(rows) > 1 and 2 * node < self.cut.shape[1]
        varying_features = np.flatnonzero(np.ptp(rows, axis=0)) if can_split else []
        if not len(varying_features):
            self.length[idx] = average_path_length(len(rows))
            return
        self.feature[idx] = varying_features[rng.integers(len(varying_features))]
        values = rows[:, self.feature[idx]]
        self.low[idx], self.high[idx], self.length[idx] = values.min(), values.max(), 1
        self.cut[idx] = rng.uniform(self.low[idx], self.high[idx])
        self._grow(tree, 2 * node, rows[values <= self.cut[idx]], rng)
        self._grow(tree, 2 * node + 1, rows[values > self.cut[idx]], rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1; inliers score about 0.5 or less.

        If a row outside a node's range had been in the training sample, it would have been isolated
        there with probability equal to its distance from the range divided by the extended range.
        Path lengths are expected values under that probability.
        """
        if not self.usual_path:
            return np.full(len(rows), 0.5)
        total_length = np.zeros(len(rows))
        row_idx = np.arange(len(rows))
        for feature, cut, low, high, length in zip(*self[:-1]):
            node = np.ones(len(rows), np.intp)
            reach_prob = np.ones(len(rows))
            for _ in range(len(cut).bit_length() - 1):
                total_length += reach_prob * length[node]
                value = rows[row_idx, feature[node]]
                lower = low[node]
                upper = high[node]
                distance = np.abs(value - np.clip(value, lower, upper))
                reach_prob *= 1 - distance / (distance + upper - lower)
                node = 2 * node + (value > cut[node])
        return 2 ** (-total_length / len(self.cut) / self.usual_path)
