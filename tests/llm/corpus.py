"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbwatt.llm.arrays import TextBuffer
from tests.support import assert_same_rows, make_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "salt",
    "count",
    "bucket",
    "places",
    "spans",
    "row",
    "size",
    "kept",
    "rank",
    "digest",
)
EDGE_CASE_TEXTS = (None, "", " \t\r\n", "word", "é 漢 😀\x1c\x0bx\x00 y")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` pseudo-random words with few repeats."""
    rng = random.Random(str(seed))
    syllables = (
        "ka",
        "lo",
        "mi",
        "né",
        "ru",
        "sta",
        "vo",
        "ßen",
        "ti",
        "pra",
        "du",
        "xe",
    )
    words = (rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words))
    return " ".join(map("".join, words))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions."""
    return " ".join(
        f"new{mark}x{n}" if n in positions else w
        for n, w in enumerate(split_words(text))
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame with extra columns to test name conflicts."""
    docs_df = make_dataframe(spark, "doc_id bigint, text string", rows).coalesce(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def deduplicate_by_id(rows) -> list[tuple]:
    """Return the maximum text for each ID, sorted by ID, followed by the rows with null IDs."""
    keyed_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return [
        *dict(keyed_rows).items(),
        *((None, text or "") for doc_id, text in rows if doc_id is None),
    ]


def make_texts(*texts: str | bytes) -> TextBuffer:
    return TextBuffer(pa.array(texts, pa.binary()))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
                table
            )
        expected = pa.table(conn.sql(sql))
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
