import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbwatt.llm.bpe import default_tokenizer
from kerbwatt.runtime import stage
from tests.llm.corpus import replace_words, generate_text
from tests.support import arrow_table, assert_same_rows, make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, n_chars bigint, document string"
)
ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 55)
# Synthetic low-quality text made of symbols and uppercase words.
LOW_QUALITY_TEXT = " ".join(
    f"{word.upper()}###!!" for word in generate_text("junk", 80).split()
)
INJECTED_DOCUMENTS = {
    1: generate_text(1, 90),
    2: generate_text(1, 90),
    3: replace_words(generate_text(1, 90), 40),
    4: f"{generate_text(4, 60)} {PASSAGE}",
    5: f"{generate_text(5, 60)}\n{PASSAGE}",
    6: f"{generate_text(6, 70)} {ITEM}",
    7: LOW_QUALITY_TEXT,
    8: None,
    9: "",
}
CLEAN_DOCUMENTS = {n: generate_text(n, 60 + n % 40) for n in range(100, 160)} | {
    160: generate_text(160, 30_000)
}


@pytest.fixture
def corpus_dir(tmp_path):
    """Return a function that writes documents, labels and a benchmark and returns their directory."""

    def write_corpus(rows) -> str:
        tables = {
            "documents": arrow_table(DOCUMENTS_SCHEMA, rows),
            "labels": arrow_table(
                "doc_id bigint, quality int",
                [(7, 0), *((n, 1) for n in CLEAN_DOCUMENTS)],
            ),
            "benchmark": arrow_table("item_id bigint, text string", [(0, ITEM)]),
        }
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_removes_injected_defects_and_preserves_clean_documents(spark, corpus_dir):
    rows = [
        *INJECTED_DOCUMENTS.items(),
        *CLEAN_DOCUMENTS.items(),
        (4, INJECTED_DOCUMENTS[4]),
        (None, generate_text(0, 70)),
    ]
    expected_docs = CLEAN_DOCUMENTS | {
        1: INJECTED_DOCUMENTS[1],
        4: INJECTED_DOCUMENTS[4],
        5: generate_text(5, 60),
    }
    tokenizer = Tokenizer.from_file(default_tokenizer())

    encoded_df = corpus_pipeline.run(spark, corpus_dir(rows))

    token_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in expected_docs.values()
    ]
    assert_same_rows(encoded_df.select("doc_id", "ids"), zip(expected_docs, token_ids))


def test_intermediate_stages_preserve_schema_and_handle_edge_case_rows(
    spark, corpus_dir
):
    def make_row(doc_id, text) -> tuple:
        return doc_id, text, None, text and len(text) or None, "extra"

    unchanged_rows = [
        make_row(4, INJECTED_DOCUMENTS[4]),
        make_row(8, None),
        make_row(None, INJECTED_DOCUMENTS[6]),
    ]
    rows = [
        *unchanged_rows,
        unchanged_rows[0],
        make_row(5, INJECTED_DOCUMENTS[5]),
        make_row(6, INJECTED_DOCUMENTS[6]),
        make_row(9, ""),
    ]
    docs_df = make_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    data_dir = corpus_dir([])
    expected_dtypes = docs_df.dtypes
    for _, transform in corpus_pipeline.STAGES[1:-1]:
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
    assert_same_rows(
        docs_df, [*unchanged_rows, make_row(5, generate_text(5, 60) + "\n")]
    )


def test_pipeline_handles_empty_input(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).isEmpty()
