"""Tests for incrementally updated tables and the jobs that maintain them."""

from datetime import date

import pytest
from pyspark.sql.functions import col, isnull, raise_error
from kerbwatt.plans.loading.facts import FACT_TABLES
from kerbwatt.sources.batches import BatchTable, KeyedTable
from kerbwatt.sources.warehouse import Warehouse
from kerbwatt.streaming.figures import AtomicChargerTable
from kerbwatt.views import create_views
from tests.examples import LOOKUP
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_rows,
    collect_rows,
    write_tables,
)

SCHEMA = "name string, n bigint"


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = BatchTable(Warehouse(spark, tmp_path / "odd [name]"), "t", SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 10, 10, 2):
        table.add(batch_id, make_dataframe(spark, SCHEMA, [("a", batch_id)]))
    assert table.batches() == [0, 2, 10]
    assert_same_rows(table.read(before=10), [("a", 0), ("a", 2)])


@pytest.mark.parametrize("compact_every", [2, 16])
def test_merge_replaces_or_deletes_all_rows_for_each_key(
    spark, tmp_path, compact_every
):
    table = KeyedTable(Warehouse(spark, tmp_path), "t", SCHEMA, ["name"], compact_every)
    batches = [
        [("a", 1), ("a", 1), ("b", 2), (None, 3), ("kept", 4)],
        [("a", 5), ("c", 6)],
        [("b", None), (None, 7)],
        [],
        [("b", 8), ("b", 9), ("c", None)],
        [("a", None)],
    ]
    expected_snapshots = [[]]
    for batch_id, rows in enumerate(batches):
        table.merge(
            batch_id, make_dataframe(spark, SCHEMA, rows), delete_where=isnull("n")
        )
        unchanged_rows = [
            row for row in expected_snapshots[-1] if row[0] not in dict(rows)
        ]
        expected_snapshots.append(
            unchanged_rows + [row for row in rows if row[1] is not None]
        )
        assert_same_rows(table.read(before=batch_id), expected_snapshots[-2])
    assert_same_rows(table.read(), expected_snapshots[-1])
    retained_batch_ids = {
        int(batch_dir.name[-1]) for batch_dir in tmp_path.glob("t.parquet/batch=*")
    }
    assert retained_batch_ids == set(
        range(2 if compact_every == 2 else 0, len(batches))
    )


def test_create_views_exposes_current_rows_for_every_table_type(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path, region_lookup=LOOKUP))
    keyed_table = KeyedTable(warehouse, "keyed", SCHEMA, ["name"], compact_every=1)
    batch_table = BatchTable(warehouse, "added", SCHEMA)
    atomic_table = AtomicChargerTable(warehouse)
    closure_df = make_dataframe(
        spark, "ancestor_ons string, descendant_ons string", [("UK", "ISL")]
    )
    for batch_id, code in enumerate(["UK", "ISL"]):
        keyed_table.merge(batch_id, make_dataframe(spark, SCHEMA, [("a", batch_id)]))
        batch_table.add(batch_id, make_dataframe(spark, SCHEMA, [("a", batch_id)]))
        atomic_table.add(
            closure_df,
            make_dataframe(spark, atomic_table.SCHEMA, [(code, date(2024, 1, 1))]),
            batch_id,
        )
    (tmp_path / "unfinished.parquet").mkdir()

    assert create_views(warehouse) == [
        "added",
        "atomic_chargers",
        "keyed",
        "region_lookup",
    ]
    assert collect_rows(spark.table("keyed")) == [("a", 1)]
    assert_same_rows(spark.table("added"), [("a", 0), ("a", 1)])
    assert collect_rows(spark.table("atomic_chargers").select("region_ons")) == [
        ("ISL",)
    ]


def test_replace_preserves_table_on_failure_and_can_overwrite_its_source(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    stored_df = warehouse.replace("t", make_dataframe(spark, SCHEMA, [("a", 1)]))

    with pytest.raises(Exception, match="halt"):
        warehouse.replace(
            "t", stored_df.withColumn("n", raise_error("halt").cast("bigint"))
        )
    assert [path.name for path in tmp_path.iterdir()] == ["t.parquet"]

    assert collect_rows(
        warehouse.replace("t", stored_df.withColumn("n", col("n") + 1))
    ) == [("a", 2)]
    (backup_dir,) = tmp_path.glob("_replaced/t-*")
    assert read_rows(backup_dir.parent, backup_dir.stem) == [("a", 1)]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(Warehouse(spark, tmp_path), "t", SCHEMA, ["name"])
    table.merge(0, make_dataframe(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "'a' AS name", "if(id = 7, raise_error('halt'), id) AS n"
    )

    with pytest.raises(Exception, match="halt"):
        table.merge(1, failing_df)

    assert (table.next_batch(), collect_rows(table.read())) == (1, [("a", 1)])
    table.merge(1, make_dataframe(spark, SCHEMA, [("a", 2)]))
    assert collect_rows(table.read()) == [("a", 2)]
