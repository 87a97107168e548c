import os
import shutil
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbwatt.operators.closure import transitive_closure
from kerbwatt.sources.arrivals import read_table_stream
from kerbwatt.sources.batches import BatchTable
from kerbwatt.sources.warehouse import Warehouse
from kerbwatt.streaming import fetches, figures, workbooks
from tests import brute_force
from tests.examples import CHARGER_PATH, LOOKUP, charger_sheets
from tests.expected import loaded_workbooks
from tests.support import (
    assert_same_rows,
    make_dataframe,
    ods_from_sheets,
    read_rows,
    collect_rows,
    write_tables,
)

APRIL = date(2023, 4, 1)
JUNE = date(2023, 6, 30)
JULY = date(2023, 7, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends input rows and runs a streaming query to completion."""
    landing = Warehouse(spark, tmp_path / "landing")

    def append_and_run(start_query, **tables) -> None:
        for name, rows in tables.items():
            if rows or not landing.has(name):
                landing.append(name, make_dataframe(spark, name, rows))
        start_query(
            *[read_table_stream(spark, landing.root, name) for name in tables]
        ).awaitTermination()

    return append_and_run


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Return a function that makes the next micro-batch fail right after its first write."""
    original_add = BatchTable.add

    def add_and_crash(*args) -> None:
        monkeypatch.setattr(BatchTable, "add", original_add)
        original_add(*args)
        raise OSError("The machine is gone")

    return lambda: monkeypatch.setattr(BatchTable, "add", add_and_crash)


def test_stream_new_releases_emits_earliest_fetch_per_release(spark, data_dir):
    excluded_releases = {
        None,
        *(filename for filename, _ in read_rows(data_dir, "processed_files")),
    }
    earliest_fetches = {}
    for page_id, url, fetched_at, html in sorted(
        read_rows(data_dir, "landing_pages"), key=lambda row: (row[2], row[0])
    ):
        release = brute_force.release_id(brute_force.find_first_link(html, "chargers"))
        if release not in excluded_releases:
            earliest_fetches.setdefault(release, (release, fetched_at, url, page_id))
    assert_same_rows(
        fetches.stream_new_releases(spark, data_dir), earliest_fetches.values()
    )


def test_weekly_polls_count_deduplicated_fetches_per_week(spark, data_dir):
    pages_by_week = defaultdict(dict)
    for _, url, fetched_at, html in sorted(read_rows(data_dir, "landing_pages")):
        pages_by_week[
            fetched_at.date() - timedelta(days=fetched_at.weekday())
        ].setdefault((url, fetched_at), html)
    expected = []
    for week_start, pages in pages_by_week.items():
        fetched_pages = [html for html in pages.values() if html is not None]
        pages_without_links = [
            html
            for html in fetched_pages
            if not any(
                brute_force.find_first_link(html, source)
                for source in brute_force.MARKERS
            )
        ]
        expected.append(
            (
                week_start,
                len(pages),
                len({url for url, _ in pages}),
                len(pages) - len(fetched_pages),
                len(pages_without_links),
            )
        )
    assert_same_rows(fetches.stream_weekly_polls(spark, data_dir), expected)


def test_ingest_reports_status_and_row_count_per_file(spark, data_dir, tmp_path):
    processed_releases = {
        filename for filename, _ in read_rows(data_dir, "processed_files")
    }
    files = {path: content for path, _, content in read_rows(data_dir, "ods_files")}
    pending_files = [
        (path, content)
        for path, content in files.items()
        if brute_force.release_id(path) not in processed_releases
        and any(marker in path for marker in brute_force.MARKERS.values())
    ]
    statuses, fact_tables = loaded_workbooks(pending_files, tmp_path / "expected")
    row_counts = Counter(
        row[0] for table in fact_tables.values() for row in collect_rows(table)
    )

    report_df = workbooks.stream_ingest_workbooks(spark, data_dir, tmp_path)

    assert_same_rows(
        report_df,
        [(path, statuses.get(path, "skipped"), row_counts[path]) for path in files],
    )
    for name, table in fact_tables.items():
        assert_same_rows(
            [row[:-1] for row in read_rows(tmp_path, f"ingested_{name}")], table
        )


def test_workbook_is_marked_processed_after_write_and_loaded_exactly_once(
    spark, tmp_path, deliver, crash_after_next_write
):
    ingest = workbooks.WorkbookIngest(
        Warehouse(spark, tmp_path), make_dataframe(spark, "processed_files", [])
    )
    file = (CHARGER_PATH, datetime(2025, 1, 6), ods_from_sheets(charger_sheets()))

    crash_after_next_write()
    with pytest.raises(StreamingQueryException):
        deliver(ingest.start, ods_files=[file, file])
    assert ingest.ledger.read().isEmpty()
    deliver(ingest.start, ods_files=[file])

    assert collect_rows(ingest.report()) == [
        (CHARGER_PATH, "loaded", 14 + 1 + 12 + 4 + 6)
    ]
    assert collect_rows(ingest.ledger.read().select("filename")) == [("rel-b",)]


def test_descendant_rows_supersede_ancestor_rows_regardless_of_arrival_order(
    spark, tmp_path, deliver, crash_after_next_write
):
    def make_count_rows(*keys) -> list[tuple]:
        return [(code, "A name", quarter, 1, 0) for code, quarter in keys]

    def read_stored_keys() -> list[tuple]:
        return sorted(collect_rows(job.table.read().select("region_ons", "quarter")))

    closure_df = transitive_closure(make_dataframe(spark, "region_lookup", LOOKUP))
    job = figures.AtomicChargers(Warehouse(spark, tmp_path), closure_df)

    deliver(
        job.start,
        charger_counts=make_count_rows(("SHR", APRIL), ("SHR", JULY), ("ISL", APRIL)),
    )
    crash_after_next_write()
    with pytest.raises(StreamingQueryException):
        deliver(
            job.start,
            charger_counts=make_count_rows(
                ("ASH", APRIL), ("NOR", JULY), ("ISL", APRIL)
            ),
        )
    assert read_stored_keys() == [("ISL", APRIL), ("SHR", APRIL), ("SHR", JULY)]

    deliver(job.start, charger_counts=[])
    assert read_stored_keys() == [
        ("ASH", APRIL),
        ("ISL", APRIL),
        ("ISL", APRIL),
        ("SHR", JULY),
    ]


def test_charger_load_emits_row_once_both_join_sides_arrive_and_recovers_from_crash(
    spark, tmp_path, deliver, crash_after_next_write
):
    job = figures.ChargerLoad(Warehouse(spark, tmp_path))

    deliver(
        job.start,
        charger_counts=[],
        vehicle_counts=[("POR", JUNE, "Battery electric", 400)],
    )
    assert job.table.read().isEmpty()
    crash_after_next_write()
    with pytest.raises(StreamingQueryException):
        deliver(
            job.start,
            charger_counts=[("POR", None, APRIL, 40, 7)] * 2,
            vehicle_counts=[],
        )
    assert collect_rows(job.table.read()) == [("POR", JUNE, 400, 40, 10.0)]

    deliver(
        job.start,
        charger_counts=[],
        vehicle_counts=[("POR", JUNE, "Range extender", 80)],
    )
    assert collect_rows(job.table.read()) == [("POR", JUNE, 480, 40, 12.0)]


def test_single_file_is_streamed_in_place_exactly_once(spark, tmp_path):
    fetch = (1, "page", datetime(2025, 1, 8), None)
    input_dir = write_tables(
        tmp_path / "odd [name]", landing_pages=[fetch], region_lookup=LOOKUP
    )
    for _ in range(2):
        polls_df = fetches.stream_weekly_polls(spark, input_dir, tmp_path / "target")
        assert collect_rows(polls_df) == [(date(2025, 1, 6), 1, 1, 1, 0)]
    assert len(list(tmp_path.glob("target/progress/*/commits/[0-9]"))) == 1
    assert not list(tmp_path.glob("target/**/landing_pages.parquet"))
