import random
from itertools import groupby, pairwise
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatt.llm import suffixes
from kerbwatt.llm.suffix_sort import bucket_runs, refine_buckets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    deduplicate_by_id,
    generate_text,
    make_texts,
)

SHORT_BYTE_STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=70).map(bytes), max_size=5
)


def brute_force_results(rows, depth: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in deduplicate_by_id(rows):
        data = text.encode()
        byte_mask = [False] * len(data)
        for start in range(len(data) - depth + 1):
            if doc_id is not None and data[start : start + depth] in seen:
                byte_mask[start : start + depth] = [True] * depth
            seen.add(data[start : start + depth])
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), byte_mask.__getitem__)
            if removed
        ]
        char_mask = [
            removed for byte, removed in zip(data, byte_mask) if byte & 0xC0 != 0x80
        ]
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            bytes(byte for byte, removed in zip(data, byte_mask) if not removed),
            "".join(char for char, removed in zip(text, char_mask) if not removed),
        )
    return results


def assert_matches_brute_force(spark, rows, depth: int) -> None:
    result = suffixes.remove_repeated_bytes(documents(spark, rows), depth).collect()
    expected = brute_force_results(rows, depth)
    assert len(result) == len(expected)
    assert {row.doc_id: (*row[1:4], row.text or "") for row in result} == expected


@settings(deadline=None, database=None)
@given(SHORT_BYTE_STRINGS, st.integers(1, 40))
def test_refined_pointers_sort_suffixes_lexicographically(strings, depth):
    strings = strings + [string[3:] + b"a" for string in strings]
    texts = make_texts(*strings)
    valid_starts = [
        n
        for start, end in pairwise(texts.offsets)
        for n in range(start, end - depth + 1)
    ]
    pointers = refine_buckets(texts, depth)[valid_starts]
    prefixes = [s[n : n + depth] for s in strings for n in range(len(s) - depth + 1)]
    pairs = sorted(set(zip(prefixes, pointers.tolist(), strict=True)))
    assert len(pairs) == len(set(prefixes))
    assert [pointer for _, pointer in pairs] == sorted(set(pointers.tolist()))


@settings(deadline=None, database=None)
@given(SHORT_BYTE_STRINGS, st.integers(1, 40))
def test_bucketing_groups_duplicates_and_covers_all_substrings(strings, depth):
    strings = strings + [b"a" + string for string in strings]
    data = b"".join(strings)
    assignments = {}
    total_count = 0
    for bucket, start, count, anchor in zip(*bucket_runs(make_texts(*strings), depth)):
        for offset in range(start, start + count):
            assignment = (bucket, anchor - offset)
            assert (
                assignments.setdefault(data[offset : offset + depth], assignment)
                == assignment
            )
        total_count += count
    assert total_count == sum(max(len(string) - depth + 1, 0) for string in strings)


def test_sample_documents_match_sql(spark, sample_dir):
    small_dir = str(Path(sample_dir).with_name("sf0.001"))
    assert_matches_sql(
        suffixes.suffix_dedup(spark, small_dir), suffixes.SUFFIX_DEDUP_SQL, small_dir
    )


def test_dedup_handles_length_threshold_and_edge_cases(spark):
    line = "".join(f"{n:03d}|" for n in range(80))
    long_text = generate_text("long", 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        f"<{line[:100]}>{line[100:199]}<{line[200:299]}é",
        f"[{line[:100]}]{line[100:199]}[{line[200:299]}è",
        "z" * 60,
        "z" * 60,
        "ab" * 3000,
        long_text + long_text[5000:5300],
        long_text[60_000:70_000],
    ]
    rows = list(enumerate(texts, -3))
    assert_matches_brute_force(
        spark, [*rows[::-1], rows[-1], (None, long_text[:500])], 100
    )


def test_oversized_buckets_are_split_to_fit_limit(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "BUCKET_PIECES", 1)
    rng = random.Random(0)

    def make_padding() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(12)))

    rows = [
        (rng.randrange(10**9), f"{make_padding()}a common line{make_padding()}")
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, rows, 18)
