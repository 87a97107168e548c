import pickle
import string
from collections import Counter
from math import isfinite, log10
from zlib import crc32

import numpy as np
import pytest

from kerbwatt.llm import language_model
from kerbwatt.llm.language_model import (
    language_model_scores,
    score_texts,
    train_language_model,
)
from kerbwatt.llm.maxent import Weights
from kerbwatt.llm.skew import salted_join
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_same_rows, read_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def unigram_scores(train_texts, rows) -> list[tuple]:
    def tokenize(text):
        return [*split_words((text or "").translate(ASCII_LOWERCASE_TABLE)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(log10((c + 0.5) / total) for c in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]


def test_unigram_baseline_is_exact_and_model_outperforms_it_on_holdout(
    spark, sample_dir
):
    rows = [row[:2] for row in read_rows(sample_dir, "documents")]
    train_docs = {
        doc_id: text for doc_id, text in rows if crc32(str(doc_id).encode()) % 5 != 1
    }

    scored_rows = language_model_scores(spark, sample_dir).collect()

    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert_same_rows(actual, unigram_scores(train_docs.values(), rows))
    assert all(row.held_out == (row.doc_id not in train_docs) for row in scored_rows)
    train_tokens = sum(row.n_tokens for row in scored_rows if not row.held_out)
    assert {row.train_tokens for row in scored_rows} == {train_tokens}
    held_out = [row for row in scored_rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in held_out)


def test_learns_word_order_and_scores_edge_case_rows(spark):
    sentence = generate_text("sentence", 12)
    train_rows = [(n, f"{sentence} {generate_text(n, 1)}") for n in range(300)] + [
        (None, None),
        (1, "É A"),
    ]
    model = train_language_model(
        documents(spark, train_rows), classes=8, lexicon_size=1
    )
    reversed_sentence = " ".join(sentence.split()[::-1])
    rows = [
        (1, sentence),
        (2, reversed_sentence),
        (3, generate_text(3, 300_000)),
        (None, "a é É"),
        (3, "unseen"),
    ]
    rows += [(4, text) for text in EDGE_CASE_TEXTS * 2]

    scored_rows = score_texts(documents(spark, rows), model).collect()

    expected = unigram_scores([text for _, text in train_rows], rows)
    assert_same_rows([row[:4] for row in scored_rows], expected)
    assert all(isfinite(row.score) and row.score < 0 for row in scored_rows)
    scores_by_id = {row.doc_id: row.score for row in scored_rows}
    assert scores_by_id[1] > scores_by_id[2] + 10
    num_unseen = model.lexicon.shared_symbols
    assert model.mass.sum() == model.train_tokens + 0.5 * (
        model.distinct_tokens + num_unseen
    )


def test_empty_input_produces_uniform_model_and_no_scores(spark):
    model = train_language_model(documents(spark, []), classes=10, exchanges=1)
    (row,) = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_known, row.base_score, row.score) == pytest.approx(
        (0, 0, -6), abs=1e-5
    )
    assert score_texts(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("distance", "foreseen"), [(2, [9]), (3, [4, 5, 6, 7])])
def test_merged_weights_learn_skip_gram_and_probabilities_sum_to_one(
    distance, foreseen
):
    rng = np.random.default_rng(0)

    def generate_sequences(count: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate four-symbol sequences that repeat with period ``distance``."""
        symbols = rng.integers(16, size=(count, 4))
        symbols[:, distance:] = symbols[:, : 4 - distance]
        return symbols.reshape(-1), np.full(count, 4)

    weights = Weights.untrained(1 << 14, np.ones((4, 4)))
    for _ in range(3):
        workers = [weights.copy() for _ in range(20)]
        for worker in workers:
            worker.descend(*generate_sequences(2000))
        weights = weights.with_evidence(
            sum(worker.evidence_since(weights) for worker in workers)
        )

    completions = np.array([[5, 9, 5, last] for last in range(16)])
    probs = (
        10 ** weights.log10_probabilities(completions.reshape(-1), np.full(16, 4))[3::4]
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5)
    assert probs[foreseen].sum() > 0.8


def test_copying_unpickled_weights_restores_numpy_fast_path_dtypes():
    weights = Weights.untrained(64, np.ones((4, 4)))
    weights.descend(np.arange(16), np.array([16]))

    restored_weights = pickle.loads(pickle.dumps(weights)).copy()

    for original, restored in zip(weights, restored_weights):
        assert restored.dtype is np.dtype(original.dtype.type)
        assert np.array_equal(restored, original)


def test_context_resets_per_text_and_large_weights_give_finite_scores():
    rng = np.random.default_rng(0)
    weights = Weights.untrained(1 << 10, np.ones((16, 16)))
    weights.table[:] = rng.normal(scale=50, size=weights.table.shape)
    texts = [[255], [3, 255], [0], [255, 255, 7, 0, 9], [4, 4, 4]]

    batched = weights.log10_probabilities(
        np.concatenate(texts), np.array([*map(len, texts)])
    )

    unbatched = [
        weights.log10_probabilities(np.array(text), np.array([len(text)]))
        for text in texts
    ]
    assert np.isfinite(batched).all()
    assert batched == pytest.approx(np.concatenate(unbatched))


def test_salts_only_hot_tokens_outside_lexicon(spark, monkeypatch):
    salted_row_counts = []

    def lookup_spy(df, *join_args):
        salted_row_counts.append(df.count())
        return salted_join(df, *join_args)

    train_rows = [(n, f"a a a b b tail{n} tail{n // 2}") for n in range(200)] + [
        (200, "hot")
    ]
    model = train_language_model(
        documents(spark, train_rows), classes=2, lexicon_size=3
    )
    rows = [*train_rows[:-1], (200, "hot " * 500 + "tail7 new " + "unseen " * 100)]
    monkeypatch.setattr(language_model, "lookup", lookup_spy)

    scored_rows = score_texts(documents(spark, rows), model).collect()

    assert salted_row_counts == [600]
    expected = unigram_scores([text for _, text in train_rows], rows)
    assert_same_rows([row[:4] for row in scored_rows], expected)
