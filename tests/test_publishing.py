from datetime import date

import pyarrow.parquet as pq
import pytest
from kerbwatt.plans.publishing.quarters import (
    overwrite_quarter_partitions,
    store_by_quarter,
)
from kerbwatt.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_dataframe, collect_rows

MARCH, JUNE = date(2023, 3, 31), date(2023, 6, 30)
EDGE_CASE_RATES = [
    ("a ", "Ŵyn 😀 " * 9000, MARCH, 1.5, None),
    ("a", "", None, None, -0.25),
    (None, None, JUNE, float("inf"), 0.0),
    ("a", "", None, None, -0.25),
]


def test_overwriting_quarter_preserves_other_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    table_dir = tmp_path / "t.parquet"
    unchanged_rows = [
        ("b", MARCH, "x", 1),
        ("a", MARCH, "y", 2),
        ("a", MARCH, "x", 3),
        ("a", None, "x", 4),
    ]
    store_by_quarter(
        warehouse,
        "t",
        make_dataframe(
            spark, "vehicle_counts", [*unchanged_rows, ("old", JUNE, "x", 5)]
        ),
    )
    (march_file,) = table_dir.glob(f"quarter={MARCH}/*.parquet")

    stored_df = overwrite_quarter_partitions(
        warehouse, "t", make_dataframe(spark, "vehicle_counts", [("new", JUNE, "x", 6)])
    )

    actual_df = stored_df.select("region_ons", "quarter", "fuel_type", "vehicles")
    assert_same_rows(actual_df, [*unchanged_rows, ("new", JUNE, "x", 6)])
    assert len(list(table_dir.glob("quarter=*"))) == 3
    assert collect_rows(pq.ParquetFile(march_file).read()) == [
        ("a", "x", 3),
        ("a", "y", 2),
        ("b", "x", 1),
    ]
