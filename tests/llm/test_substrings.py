import random
from itertools import groupby

import pytest

from kerbwatt.llm.substrings import (
    SUBSTRING_DEDUP_SQL,
    remove_repeated_passages,
    substring_dedup,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    deduplicate_by_id,
    generate_text,
    split_words,
)


def brute_force_substring_dedup(rows, window: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in deduplicate_by_id(rows):
        words = split_words(text)
        ngrams = list(zip(*(words[offset:] for offset in range(window))))
        mask = [False] * len(words)
        for start, ngram in enumerate(ngrams):
            if doc_id is not None and ngram in seen:
                mask[start : start + window] = [True] * window
        seen.update(ngrams)
        runs = [
            list(run)
            for removed, run in groupby(range(len(words)), mask.__getitem__)
            if removed
        ]
        deduped_text = " ".join(
            word for word, removed in zip(words, mask) if not removed
        )
        results[doc_id] = (
            len(words),
            sum(mask),
            [(run[0], run[-1] + 1) for run in runs],
            deduped_text,
        )
    return results


def assert_matches_brute_force(spark, rows, window: int) -> None:
    result = remove_repeated_passages(documents(spark, rows), window).collect()
    expected = brute_force_substring_dedup(rows, window)
    assert len(result) == len(expected)
    assert {row.doc_id: row[1:] for row in result} == expected


def test_sample_documents_match_sql(spark, sample_dir):
    assert_matches_sql(
        substring_dedup(spark, sample_dir), SUBSTRING_DEDUP_SQL, sample_dir
    )


def test_dedup_handles_all_alignments_and_edge_cases(spark):
    rows = [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2, 1)]
    for shift in range(14):
        passage = generate_text(("passage", shift), 12 + shift // 7)
        rows.append(
            (shift, f"{generate_text(('before', shift), shift % 7)}\n{passage}")
        )
        rows.append(
            (100 + shift, f"x\t{passage}  {generate_text(('after', shift), 3)}")
        )
    long_text = generate_text("long", 280_000)
    common_text = generate_text("common", 20)
    rows += [
        (200 + n, f"{generate_text(n, n % 9)} {common_text} {n} {common_text}")
        for n in range(60)
    ]
    rows += [(300, long_text), (301, long_text[-4000:])]
    rows += [(302, "a " * 500), (303, "a " * 13 + "b " + "a " * 40)]
    assert_matches_brute_force(
        spark, [*rows[::-1], rows[-1], (302, "a"), (None, common_text)], 13
    )


@pytest.mark.parametrize("window", [1, 6])
def test_dedup_handles_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(80)]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(999), 80), texts)), window
    )


def test_dedup_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 13)
