import random
from collections import Counter

import numpy as np

from kerbwatt.llm import quality
from kerbwatt.llm.isolation_forest import IsolationForest
from kerbwatt.llm.tables import read_corpus_table, read_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_same_rows, make_dataframe, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_rule_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ("a", "b", "é#", " ", " ", "\n", "\r\n", "<😀>", " ")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, generate_text(0, 300_000)]),
        (None, "x\nx"),
        (3, "word"),
    ]
    stats_df = quality.rule_statistics(documents(spark, rows))
    expected = [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows]
    assert_same_rows([row[:6] for row in stats_df.collect()], expected)


def test_isolation_forest_detects_outliers_between_and_outside_clusters():
    rng = np.random.default_rng(0)
    sample = np.vstack([rng.normal(centre, 1, (500, 2)) for centre in (0, 20)])
    forest = IsolationForest.fit(sample, trees=64, tree_rows=256, seed=0)
    inlier_score, midpoint_score, outlier_score = forest.score(
        np.array([[0.0, 0], [10, 10], [200, 0]])
    )
    assert inlier_score < 0.5 < 0.6 < midpoint_score < outlier_score


def test_quality_predictions_generalize_to_held_out_labels(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    docs_df = read_documents(spark, sample_dir)
    predictions_df = quality.judge_quality(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = predictions_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(held_out_df.select("quality", "kept")))
    assert confusion_matrix[1, True] >= 19 * confusion_matrix[1, False]
    assert (
        confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]
        and confusion_matrix[0, False]
    )


def test_base_rules_handle_edge_case_rows_without_usable_labels(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    rows = [
        (1, generate_text(3, 49)),
        (2, generate_text(3, 50)),
        (2, generate_text(3, 50)),
        (None, generate_text(4, 60)),
    ]
    rows += [
        (3, half_repeated),
        (4, half_repeated.replace(generate_text(2, 1) + " ", "")),
        (5, None),
    ]
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(None, 0), (2, None), (3, 1), (3, 1)]
    )

    predictions = quality.judge_quality(documents(spark, rows), labels_df).collect()

    expected = [
        (1, True),
        (2, False),
        (2, False),
        (None, False),
        (3, False),
        (4, True),
        (5, True),
    ]
    assert_same_rows([(row.doc_id, row.base_failed) for row in predictions], expected)
    assert not any(row.kept for row in predictions if row.base_failed)
    assert {row.threshold for row in predictions} == {quality.UNCALIBRATED_THRESHOLD}
