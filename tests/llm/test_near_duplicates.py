from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from kerbwatt.llm.arrays import mix64
from kerbwatt.llm.bag_minhash import (
    Bags,
    shingle_bags,
    minhash_signatures,
    weighted_jaccard,
)
from kerbwatt.llm.near_duplicates import BLOCK_LOAD, near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    deduplicate_by_id,
    generate_text,
    make_texts,
    split_words,
)
from tests.support import assert_same_rows


def count_shingles(text: str) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    overlap = (min(left, right, key=len) & max(right, left, key=len)).total()
    return overlap / max(left.total() + right.total() - overlap, 1)


def brute_force_clusters(rows) -> list[tuple]:
    texts = {
        doc_id: text for doc_id, text in deduplicate_by_id(rows) if doc_id is not None
    }
    bags, clusters = {doc_id: count_shingles(text) for doc_id, text in texts.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    for a, b in combinations(texts, 2):
        if texts[a] == texts[b] or jaccard_similarity(bags[a], bags[b]) >= 0.8:
            min_label, max_label = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return [*clusters.items(), *((None, None) for doc_id, _ in rows if doc_id is None)]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1, 1, 1], [1, 1, 1]),
        ([1], [3]),
        ([5, 100, 1], [7, 61, 2]),
        ([1] * 50, [2] * 25 + [1] * 25),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    size, num_hashes = len(left), 4096
    elements = np.tile(mix64(np.arange(size)), 2)
    bags = Bags(np.repeat([0, 1], size), elements, np.array(left + right), 2)
    left_signature, right_signature = minhash_signatures(bags, num_hashes)
    expected = sum(map(min, left, right)) / sum(map(max, left, right))
    std_error = (expected * (1 - expected) / num_hashes) ** 0.5
    assert abs((left_signature == right_signature).mean() - expected) <= 4 * std_error


def test_signature_is_independent_of_other_texts_in_batch():
    text = generate_text(0, 40) + " again" * 30
    unbatched = minhash_signatures(shingle_bags(make_texts(text), 5), 128)
    batched = minhash_signatures(
        shingle_bags(make_texts("", generate_text(1, 900), text, "word"), 5), 128
    )
    assert np.isfinite(unbatched).all() and (unbatched[0] == batched[2]).all()


def test_weighted_jaccard_counts_repeated_shingles():
    pairs = [
        ("a " * 14, "a " * 12),
        ("a " * 30, "a " * 10),
        ("x y", "x\ny"),
        ("", ""),
        ("x", "y"),
    ]
    left, right = (shingle_bags(make_texts(*side), 5) for side in zip(*pairs))
    assert weighted_jaccard(left, right).tolist() == [0.8, 6 / 26, 1, 0, 0]


@pytest.mark.parametrize("block_load", [BLOCK_LOAD, 800])
def test_clusters_match_brute_force(spark, monkeypatch, block_load):
    monkeypatch.setattr("kerbwatt.llm.near_duplicates.BLOCK_LOAD", block_load)
    base_text = generate_text("base", 120)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        replace_words(long_text, 9),
        "a " * 14,
        "a " * 12,
        "a " * 60,
        base_text,
        base_text,
    ]
    texts += [replace_words(base_text, *range(10, 10 * step, 10)) for step in (3, 5, 7)]
    texts += [
        replace_words(base_text, 7 * n, 100 - 3 * n, 3, mark=n) for n in range(1, 12)
    ]
    template = generate_text("family", 100)
    texts += [
        replace_words(template, *Random(n).sample(range(0, 100, 8), 3))
        for n in range(60)
    ]
    texts += [
        replace_words(template, *Random(n).sample(range(100), 2), mark=n)
        for n in range(90)
    ]
    texts += [f"{passage} {generate_text(n, 5 + n)}" for n in range(24, -1, -1)]
    rows = [*enumerate(texts, -5), (10, texts[15]), (None, base_text)]

    clusters_df = near_duplicate_classes(documents(spark, rows))

    assert_same_rows(clusters_df, brute_force_clusters(rows))
