from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from kerbwatt.operators.sheets import ValidatedSheets
from kerbwatt.plans.dashboard.totals import chargers_rollup
from kerbwatt.plans.loading import facts
from kerbwatt.plans.loading.intake import ValidatedWorkbooks
from kerbwatt.plans.releases import refresh
from tests import brute_force
from tests.examples import (
    CHARGER_PATH,
    LOOKUP,
    VEHICLE_PATH,
    charger_sheets,
    make_landing_page,
    vehicle_sheets,
)
from tests.expected import loaded_workbooks, build_expected_models
from tests.support import (
    assert_same_rows,
    make_dataframe,
    ods_from_sheets,
    read_rows,
    collect_rows,
    write_tables,
)

MONDAY = datetime(2025, 1, 6)


def expected_tables(data_dir: str, scratch_dir: Path) -> tuple[dict, set[str]]:
    """Compute a refresh's expected tables (except processed_files) and loaded charger releases."""
    current_releases = {
        (release, source)
        for _, source, _, release in brute_force.get_current_releases(
            read_rows(data_dir, "landing_pages")
        )
    }
    current_files = [
        (path, content)
        for path, _, content in read_rows(data_dir, "ods_files")
        for source, marker in brute_force.MARKERS.items()
        if marker in path
        and "/" in path
        and (brute_force.release_id(path), source) in current_releases
    ]
    statuses, fact_tables = loaded_workbooks(current_files, scratch_dir)
    lookup = brute_force.parse_lookup_rows(read_rows(data_dir, "lookup_files"))
    loaded_charger_paths = [
        path
        for path, status in statuses.items()
        if status == "loaded" and "evci9001_" in path
    ]
    return {
        **fact_tables,
        **build_expected_models(fact_tables, lookup, scratch_dir),
    }, set(map(brute_force.release_id, loaded_charger_paths))


def write_example_inputs(directory: Path, **extra_tables) -> str:
    files = [
        (CHARGER_PATH, MONDAY, ods_from_sheets(charger_sheets())),
        (VEHICLE_PATH, MONDAY, ods_from_sheets(vehicle_sheets())),
    ]
    pages = [(1, "page", MONDAY, make_landing_page(CHARGER_PATH, VEHICLE_PATH))]
    return write_tables(
        directory,
        landing_pages=pages,
        ods_files=files,
        region_lookup=LOOKUP,
        **extra_tables
    )


def get_file_mtimes(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_closure_is_built_only_by_run_that_reaches_model_step(
    spark, tmp_path, monkeypatch
):
    input_dir = write_example_inputs(tmp_path / "data")
    target_dir = tmp_path / "warehouse"
    lookup = [
        *LOOKUP,
        LOOKUP[-1],
        (None, "No code", "Isles", "ISL"),
        (None, None, None, None),
    ]
    write_tables(tmp_path / "data", region_lookup=lookup)
    closure_spy = Mock(wraps=refresh.transitive_closure)
    monkeypatch.setattr(refresh, "transitive_closure", closure_spy)

    assert collect_rows(refresh.refresh_restart(spark, input_dir, target_dir)) == [
        ("rel-b", True, None)
    ]

    expected_pairs = [
        *brute_force.compute_distances(LOOKUP),
        ("UK", None),
        ("ISL", None),
        (None, None),
    ]
    assert_same_rows(read_rows(target_dir, "region_closure"), expected_pairs)
    assert closure_spy.call_count == 1


def test_header_size_is_computed_once_for_all_fact_tables(spark, tmp_path, monkeypatch):
    header_join_spy = Mock(wraps=ValidatedSheets._header_join.func)
    monkeypatch.setattr(ValidatedSheets._header_join, "func", header_join_spy)

    refresh.full_refresh(
        spark, write_example_inputs(tmp_path / "data"), tmp_path / "warehouse"
    )

    assert len(read_rows(tmp_path / "warehouse", "chargers")) == 14
    assert header_join_spy.call_count == 1


def test_facts_are_rebuilt_only_if_files_or_rules_changed_or_table_is_incomplete(
    spark, tmp_path, monkeypatch
):
    input_dir = write_example_inputs(tmp_path / "data")
    target_dir = tmp_path / "data"
    missing_download_page = (
        2,
        "other page",
        MONDAY,
        make_landing_page("rel-x/evci9001_2023-07.ods"),
    )
    write_tables(
        tmp_path / "data",
        landing_pages=[*read_rows(input_dir, "landing_pages"), missing_download_page],
    )
    chargers_dir = target_dir / "chargers.parquet"

    initial_summary = collect_rows(refresh.full_refresh(spark, input_dir, target_dir))
    initial_mtimes = get_file_mtimes(chargers_dir)
    assert_same_rows(
        refresh.full_refresh(spark, input_dir, target_dir), initial_summary
    )
    assert get_file_mtimes(chargers_dir) == initial_mtimes

    (chargers_dir / "_SUCCESS").unlink()
    assert_same_rows(
        refresh.full_refresh(spark, input_dir, target_dir), initial_summary
    )
    assert (chargers_dir / "_SUCCESS").exists()

    correction = facts.Correction("Brook", "2023-07-01", 0.5)
    monkeypatch.setattr(facts, "CORRECTIONS", (correction,))
    refresh.full_refresh(spark, input_dir, target_dir)
    totals_df = chargers_rollup(spark, str(target_dir)).filter(
        "region_ons = 'BRK' AND all_chargers > 0"
    )
    assert totals_df.first().fast_chargers == 0.5

    truncated_sheets = charger_sheets()
    truncated_sheets["1a"].pop()
    write_tables(
        tmp_path / "data",
        ods_files=[(CHARGER_PATH, MONDAY, ods_from_sheets(truncated_sheets))],
    )
    refresh.full_refresh(spark, input_dir, target_dir)
    assert len(read_rows(target_dir, "chargers")) == 12
    assert read_rows(target_dir, "region_lookup") == LOOKUP


def test_new_vehicle_release_alone_does_not_trigger_refresh(spark, tmp_path):
    input_dir = write_example_inputs(
        tmp_path / "data", processed_files=[("rel-b", None)]
    )
    summary_df = refresh.full_refresh(spark, input_dir, tmp_path / "out")
    assert (summary_df.columns, summary_df.collect()) == (
        ["table_name", "row_count", "measure_sum"],
        [],
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "processed_files.parquet"
    ]


def test_unused_sheets_produce_no_rows_but_workbook_is_still_validated(spark):
    unused_sheets = {
        name: [["A note"]] for name in ("", "veh0142", "04", "a/b=c", "other_sheets")
    }
    files = [
        (VEHICLE_PATH, ods_from_sheets(unused_sheets | vehicle_sheets())),
        ("notes/veh0142.ods", ods_from_sheets(unused_sheets)),
        ("notes/veh0142.ods", ods_from_sheets(unused_sheets)),
        ("unnamed/veh0142.ods", ods_from_sheets({"": [["A note"]]})),
        ("blank/veh0142.ods", ods_from_sheets({})),
        (None, ods_from_sheets(vehicle_sheets())),
        # Synthetic corrupt file.
        ("damaged/veh0142.ods", b"no archive"),
    ]

    workbooks = ValidatedWorkbooks(
        make_dataframe(spark, "path string, content binary", files)
    )

    assert collect_rows(workbooks.accepted()) == [(VEHICLE_PATH,)]
    assert workbooks.facts("ev_registrations").count() == 6
    assert_same_rows(workbooks.digests.select("path"), [(path,) for path, _ in files])
    assert_same_rows(
        workbooks.quarantine().drop("reason"),
        [
            ("notes/veh0142.ods", "rejected", "VEH0142"),
            ("unnamed/veh0142.ods", "rejected", "VEH0142"),
            ("blank/veh0142.ods", "unreadable", None),
            ("damaged/veh0142.ods", "unreadable", None),
        ],
    )


def test_empty_input_produces_empty_tables(spark):
    workbooks = ValidatedWorkbooks(
        make_dataframe(spark, "path string, content binary", [])
    )
    for df in (
        workbooks.digests,
        workbooks.accepted(),
        workbooks.quarantine(),
        workbooks.facts("chargers"),
    ):
        assert df.collect() == []
