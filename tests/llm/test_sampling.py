import pytest
from pyspark.sql.functions import col

from kerbwatt.llm.sampling import sample_by_hash


@pytest.fixture
def rows(spark):
    """Return rows in three skewed tiers, with duplicate hashes and the min and max int64 hashes."""
    hash_expr = f"CASE id WHEN 0 THEN {-(2**63)} WHEN 1 THEN {2**63 - 1} ELSE xxhash64(id div 2) END"
    tier_expr = "CASE WHEN id < 10 THEN -3 WHEN id < 200 THEN 0 ELSE 1 END"
    return spark.range(0, 20_000, 1, 20).selectExpr(
        f"{tier_expr} AS tier", f"{hash_expr} AS lot", "id"
    )


@pytest.mark.parametrize("size", [0, 1, 10, 11, 999, 30_000])
def test_sample_is_prefix_of_sorted_rows(rows, size):
    sample_df = sample_by_hash(rows, size, col("lot"), col("tier"))
    assert sample_df.collect() == sorted(rows.collect())[:size]


def test_prunes_rows_before_final_sort(rows, monkeypatch):
    monkeypatch.setattr(type(rows), "limit", lambda df, size: df)
    assert 500 <= sample_by_hash(rows, 500, col("lot")).count() < 1200


def test_empty_input_returns_empty_sample(rows):
    assert sample_by_hash(rows.filter("false"), 5, col("lot")).isEmpty()
