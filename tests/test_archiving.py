from datetime import date, datetime

import pytest

from kerbwatt.plans.releases.archiving import (
    archive_landed_workbooks,
    extract_publication_times,
)
from kerbwatt.sources.warehouse import Warehouse
from tests.examples import make_landing_page
from tests.support import (
    assert_same_rows,
    make_cells,
    make_dataframe,
    ods_from_sheets,
    read_rows,
    write_tables,
)

MONDAY = datetime(2025, 1, 6)
FRIDAY = datetime(2025, 1, 10)
DATED = {"Cover": [["Published", date(2025, 1, 2)]]}
UNDATED = {"Cover": [["Draft"]]}


def test_archiving_is_idempotent_after_partial_failure(spark, tmp_path, monkeypatch):
    # The file r4/cut.ods is intentionally truncated.
    files = {
        "r0/listed.ods": b"",
        "r1/stored.ods": ods_from_sheets(DATED),
        "r2/dated.ods": ods_from_sheets(DATED),
        "deep/r3/undated.ods": ods_from_sheets(UNDATED),
        "r4/cut.ods": ods_from_sheets(DATED)[:50],
        "r5/stray.ods": ods_from_sheets(DATED),
    }
    fetches = [
        (
            1,
            "late page",
            FRIDAY,
            make_landing_page("r2/dated.ods", "deep/r3/undated.ods#top"),
        ),
        (
            3,
            "tied page",
            MONDAY,
            make_landing_page("r2/dated.ods", "xr5/stray.ods", "?/r5/stray.ods"),
        ),
        (
            2,
            "first page",
            MONDAY,
            make_landing_page("r2/dated.ods?download=1", "r4/cut.ods"),
        ),
    ]
    input_dir = write_tables(
        tmp_path / "data",
        ods_files=[(path, FRIDAY, content) for path, content in files.items()],
        landing_pages=fetches,
        workbooks=[("r0/listed.ods", "old page", MONDAY, MONDAY)],
        sheet_cells=make_cells("r1/stored.ods", UNDATED),
    )
    original_append = Warehouse.append

    def append_then_fail(*args) -> None:
        original_append(*args)
        raise OSError("The machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "append", append_then_fail)
        archive_landed_workbooks(spark, input_dir, tmp_path)
    assert [
        len(read_rows(tmp_path, name)) for name in ("sheet_cells", "workbooks")
    ] == [4, 1]

    for _ in range(2):
        assert_same_rows(
            archive_landed_workbooks(spark, input_dir, tmp_path),
            [
                ("r0/listed.ods", "known", "old page", MONDAY, 0),
                ("r1/stored.ods", "known", None, None, 1),
                ("r2/dated.ods", "archived", "first page", datetime(2025, 1, 2), 2),
                ("deep/r3/undated.ods", "archived", "late page", FRIDAY, 1),
                ("r4/cut.ods", "unreadable", None, None, 0),
                ("r5/stray.ods", "unlinked", None, None, 0),
            ],
        )
    assert [
        bool(reason) for *_, reason in read_rows(tmp_path, "archive_quarantine")
    ] == [True] * 2


def test_publication_time_combines_cover_sheet_date_and_time(spark):
    covers = {
        "both": [("date", "2025-01-02"), ("time", "PT09H30M05S")],
        "minutes only": [("date", "2025-01-02T01:00:00"), ("time", "PT90M")],
        "text for a time": [("date", "2025-01-02"), ("string", "PT09H")],
        "text for a date": [("string", "2025-01-02"), ("time", "PT09H")],
    }
    cells = [
        (path, "Cover", 1, col_no, *cell)
        for path, row in covers.items()
        for col_no, cell in enumerate(row, 2)
    ]
    expected_times = [
        *(datetime(2025, 1, 2, *time) for time in [(9, 30, 5), (2, 30), ()]),
        None,
    ]
    assert_same_rows(
        extract_publication_times(make_dataframe(spark, "sheet_cells", cells)),
        zip(covers, expected_times),
    )
