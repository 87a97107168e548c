import re
from collections import Counter

from kerbwatt.llm import decontamination, skew
from kerbwatt.llm.decontamination import (
    BENCHMARK_OVERLAP_SQL,
    benchmark_overlap,
    contained_items,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    replace_words,
    deduplicate_by_id,
    generate_text,
)
from tests.support import assert_same_rows, make_dataframe

ITEMS_SCHEMA = "item_id bigint, text string, size string"


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def brute_force_contamination(rows, items) -> list[tuple]:
    doc_shingles = {
        doc_id: shingles(text)
        for doc_id, text in deduplicate_by_id(rows)
        if doc_id is not None
    }
    item_shingles = [
        (item_id, shingles(text)) for item_id, text in items if shingles(text)
    ]
    scores = [
        (len(ngrams & doc_shingles[doc_id]) / len(ngrams), doc_id, item_id)
        for item_id, ngrams in item_shingles
        for doc_id in doc_shingles
    ]
    max_containment = {
        (doc_id, item_id): score
        for score, doc_id, item_id in sorted(scores, key=lambda row: row[0])
    }
    return [(*pair, score) for pair, score in max_containment.items() if score >= 0.8]


def test_sample_documents_match_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_overlap(spark, sample_dir), BENCHMARK_OVERLAP_SQL, sample_dir
    )


def test_finds_items_of_all_sizes_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    items = [
        (size, generate_text(size, size))
        for size in (4, 5, 9, 14, 15, 19, 24, 33, 59, 304)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 60_000)} {items[3][1].title().replace(' ', ', ')}!",
    ]
    for size, text in items:
        threshold_words = round(0.8 * (size - 4)) + 4
        texts += [
            text,
            replace_words(text, size // 2),
            replace_words(text, 0, size - 1),
        ]
        texts += [
            f"{generate_text(n, 30)} {generate_text(size, n)}"
            for n in range(threshold_words - 1, threshold_words + 2)
        ]
    rows = [*enumerate(texts), (7, texts[7]), (None, items[5][1])]
    items += [
        items[4],
        (24, replace_words(items[6][1], 0)),
        (None, items[2][1]),
        (1, None),
        (2, ""),
    ]

    matches_df = contained_items(
        documents(spark, rows), make_dataframe(spark, ITEMS_SCHEMA, items)
    )

    assert_same_rows(matches_df, brute_force_contamination(rows, items))


def test_empty_benchmark_returns_no_matches(spark):
    assert contained_items(
        documents(spark, [(1, generate_text(1, 9))]),
        make_dataframe(spark, ITEMS_SCHEMA, []),
    ).isEmpty()


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, generate_text(n, 25)) for n in range(5000)]
    rows = [(1, "\n".join(text for _, text in items)), (2, generate_text("clean", 80))]
    matches_df = contained_items(
        documents(spark, rows), make_dataframe(spark, ITEMS_SCHEMA, items)
    )
    assert_same_rows(matches_df, [(1, item_id, 1.0) for item_id, _ in items])


def test_shared_prompt_does_not_generate_candidates(spark):
    prompt = generate_text("prompt", 30)
    items = [(n, f"{prompt} {generate_text(n, 30)}") for n in range(200)]
    rows = [(n, f"{generate_text(-n, 40)} {prompt}") for n in range(1, 200)] + [
        (0, items[7][1])
    ]

    signatures_df = decontamination._build_item_signatures(
        make_dataframe(spark, ITEMS_SCHEMA, items), 0.8, 5
    )
    candidates_df = decontamination._find_candidate_pairs(
        documents(spark, rows), signatures_df, 5
    )

    shingle_counts = Counter(
        value for row in signatures_df.collect() for value in row.signature
    )
    assert max(shingle_counts.values()) < decontamination._COMMON_SHINGLE_RATIO
    assert [row.doc_id for row in candidates_df.collect()] == [0]
