"""NumPy implementation of a hashed maximum-entropy model with a class-factored softmax.

The model predicts one of ``width ** 2`` symbols in two steps: its class, then the symbol within
the class. A feature is a pattern of preceding symbols. At each step it is hashed to a row of
``width`` weights in one shared table, so each token accesses six rows regardless of table size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from kerbwatt.llm.arrays import MIX_A, mix64, lengths_to_offsets

# Lookback distances for each feature: the bigram, two skip-grams and the trigram.
FEATURES = ((1,), (2,), (3,), (1, 2))
# Data is much sparser within a class, so only this many features are used to predict the symbol.
MEMBER_FEATURES = 2
BATCH_TOKENS = 2048
LEARNING_RATE = 4.0
# Initial update count for each row, which damps its first gradient steps.
PRIOR_UPDATES = 60.0
_LOGIT_BOUND = 60
_CACHE_LINE_BYTES = 64


class Weights(NamedTuple):
    """The hashed weight ``table``, its per-row update counts (``updated``) and a fixed ``bias``.

    The bias holds unigram log-probabilities: one row per class, plus a final row of class priors.
    """

    table: np.ndarray
    updated: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, n_rows: int, mass: np.ndarray) -> Weights:
        """Initialize a unigram model from ``mass``, indexed by class and symbol within class."""
        counts = np.vstack([mass, mass.sum(axis=1)]) + 1e-20
        bias = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(
            np.zeros((n_rows, len(mass)), np.float32),
            np.full(n_rows, PRIOR_UPDATES),
            bias,
        )

    def copy(self) -> Weights:
        """Return a deep copy, cache-aligned and with built-in dtypes for NumPy performance."""
        return Weights(*map(_aligned_copy, self))

    def log10_probabilities(
        self, symbols: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's log10 probability. ``counts`` holds the length of each text."""
        log_probs = np.zeros(len(symbols))
        for batch, rows, node, target in self._steps(
            symbols, counts, np.arange(len(symbols))
        ):
            exp_logits, normalizer = self._odds(rows, node)
            log_probs[batch] += np.log10(
                exp_logits.take(target) / normalizer.astype(float)
            )
        return log_probs

    def descend(self, symbols: np.ndarray, counts: np.ndarray) -> None:
        """Run SGD on shuffled mini-batches. A row's learning rate decays with its update count."""
        order = np.random.default_rng(len(symbols)).permutation(len(symbols))
        for _, rows, node, target in self._steps(symbols, counts, order):
            gradient, normalizer = self._odds(rows, node)
            gradient /= -normalizer[:, None]
            gradient.reshape(-1)[target] += 1
            np.add.at(self.updated, rows.reshape(-1), 1.0)
            learning_rates = (LEARNING_RATE / self.updated.take(rows)).astype(
                np.float32
            )
            for row, rate in zip(rows, learning_rates):
                updates = rate.repeat(gradient.shape[1]).reshape(gradient.shape)
                updates *= gradient
                _scatter_add_rows(self.table, row, updates)

    def evidence_since(self, initial: Weights) -> np.ndarray:
        """Return the updates since ``initial`` in a form that can be summed across workers.

        Each row holds its weight delta scaled by its total update count (as a confidence weight),
        followed by its number of new updates.
        """
        delta = (self.table - initial.table) * self.updated[:, None].astype(np.float32)
        return np.column_stack(
            [delta, (self.updated - initial.updated).astype(np.float32)]
        )

    def with_evidence(self, updates: np.ndarray) -> Weights:
        """Apply summed worker updates, in effect averaging early steps and adding later ones."""
        update_counts = self.updated + updates[:, -1]
        delta = (updates[:, :-1] / update_counts[:, None]).astype(np.float32)
        return Weights(self.table + delta, update_counts, self.bias)

    def _steps(
        self, symbols: np.ndarray, counts: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple]:
        """Yield token indices, table rows, bias rows and targets for each batch and softmax level.

        Targets are indices into the batch's flattened ``_odds`` output.
        """
        n_rows, width = self.table.shape
        histories = _histories(symbols, counts, width**2)
        for start in range(0, len(order), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            history = histories.take(batch, axis=0).T.astype(np.int64, order="C")
            class_id = history[0] // width
            member_id = history[0] - class_id * width
            features = _hash_contexts(history)
            offsets = np.arange(0, len(batch) * width, width)
            class_level = features, np.full(len(batch), width), class_id
            member_level = features[:MEMBER_FEATURES], class_id, member_id
            for level_features, node, target in (class_level, member_level):
                hashed = (level_features + node.view(np.uint64)) * MIX_A >> 32
                yield batch, (hashed * n_rows >> 32).view(
                    np.int64
                ), node, offsets + target

    def _odds(
        self, rows: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self.bias.take(node, axis=0)
        for row in rows:
            logits += self.table.take(row, axis=0)
        if max(logits.max(), -logits.min()) > _LOGIT_BOUND:
            np.clip(logits, -_LOGIT_BOUND, _LOGIT_BOUND, out=logits)
        exp_logits = np.exp(logits, out=logits)
        return exp_logits, np.einsum("ij->i", exp_logits)


def _histories(symbols: np.ndarray, counts: np.ndarray, n_symbols: int) -> np.ndarray:
    """Return each token's symbol, then its preceding symbols plus one, zero-padded per text."""
    max_distance = max(map(max, FEATURES))
    starts = lengths_to_offsets(counts)[:-1]
    histories = np.zeros(
        (len(symbols), max_distance + 1), np.min_scalar_type(n_symbols)
    )
    histories[:, 0] = symbols
    lagged = histories[:, 0] + 1
    for distance in range(1, max_distance + 1):
        lagged = np.roll(lagged, 1)
        lagged[starts[counts > 0]] = 0
        histories[:, distance] = lagged
    return histories


def _hash_contexts(history: np.ndarray) -> np.ndarray:
    """Hash each context feature of a batch. ``history`` has one row per lookback distance."""
    keys = []
    for key, distances in enumerate(FEATURES, 1):
        for distance in distances:
            key = key << 24 | history[distance]
        keys.append(key)
    return mix64(np.array(keys))


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add ``updates`` to the given table rows in place, accumulating over duplicate indices.

    NumPy does this much faster on a flat array, with each pair of weights viewed as one complex
    number.
    """
    pairs = table.view(np.complex64)
    width = pairs.shape[1]
    flat_indices = (rows * width).repeat(width)
    flat_indices += _column_indices(width)[: len(flat_indices)]
    np.add.at(pairs.reshape(-1), flat_indices, updates.view(np.complex64).reshape(-1))


@cache
def _column_indices(width: int) -> np.ndarray:
    return np.tile(np.arange(width), BATCH_TOKENS)


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy of an array, using NumPy's built-in dtype.

    An array pickled for a task has a dtype that is equal but not identical to the built-in one,
    which makes ``np.add.at`` many times slower.
    """
    buf = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape, values.dtype.type, buf, -buf.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = values
    return aligned
