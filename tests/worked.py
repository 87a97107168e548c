"""Small report inputs, with expected results computed by hand from each report's rules.

Together they cover ties, gaps, nulls, duplicate rows, multi-parent regions and zero denominators.
"""

from datetime import date, datetime, timedelta

from tests.examples import CHARGER_PATH, CODE, NAME, VEHICLE_PATH, charger_sheets
from tests.support import make_cells, sheet

# Quarter start and end dates from 2023 onwards.
QUARTER_STARTS = [date(2023 + n // 4, n % 4 * 3 + 1, 1) for n in range(12)]
QUARTER_ENDS = [day - timedelta(days=1) for day in QUARTER_STARTS[1:]]
S0, S1, S2, S3, S4 = QUARTER_STARTS[:5]
E0, E1, E2, E3, E4 = QUARTER_ENDS[:5]

# Cove has two parents, Ash and Beech; Dale's only parent is Ash.
TREE = [
    ("R", "Root", None, None),
    ("A", "Ash", "Root", "R"),
    ("B", "Beech", "Root", "R"),
    ("C", "Cove", "Ash", "A"),
    ("C", "Cove", "Beech", "B"),
    ("D", "Dale", "Ash", "A"),
]


def make_charger_rows(*rows: tuple) -> list[tuple]:
    """Convert ``(code, quarter, all, fast)`` tuples to charger rows with a null region name."""
    return [(code, None, *rest) for code, *rest in rows]


def make_quarterly_series(code: str, *counts: int | None) -> list[tuple]:
    return [
        (code, None, quarter, count) for quarter, count in zip(QUARTER_STARTS, counts)
    ]


def make_vehicle_count_rows(code: str, *counts: int | None) -> list[tuple]:
    return [
        (code, quarter, "b", count)
        for quarter, count in zip(QUARTER_ENDS, counts)
        if count is not None
    ]


def make_rows_for_codes(codes: str, *values) -> list[tuple]:
    """Return one row per single-letter region code, each with the same values."""
    return [(code, *values) for code in codes]


def make_charger_workbook_cells(
    release: str, rows: str, fast_rows: str = ""
) -> list[tuple]:
    header = f"{CODE},{NAME},Jan-23"
    sheets = {
        "1a": sheet(3, f"{header}\n{rows}"),
        "1b": sheet(3, f"{header}\n{fast_rows}"),
    }
    return make_cells(f"{release}/evci9001_", sheets)


def make_vehicle_workbook_cells(path: str, *rows: str) -> list[tuple]:
    header = "Units,ONS Sort,ONS Geography,ONS Code,BodyType,Fuel,Keepership,2023 Q1"
    return make_cells(path, {"VEH0142": sheet(5, "\n,,,".join([header, *rows]))})


METRICS_INPUTS = {
    "region_lookup": TREE,
    "charger_counts": make_charger_rows(
        ("R", S0, 100, 10),
        ("A", S0, 50, 5),
        ("C", S0, 10, 2),
        ("D", S0, None, None),
        ("X", S0, 7, 1),
        ("R", S1, 30, 3),
        ("B", S1, 0, 0),
    ),
    "vehicle_counts": [
        ("A", E0, "b", 999),
        ("C", E0, "b", 100),
        ("C", E0, "h", 20),
        ("D", E0, "b", 5000),
        ("B", E1, "b", 8),
    ],
    "charger_rates": make_charger_rows(
        *[
            ("R", S0, 5),
            ("C", S0, 10),
            ("C", S0, 8),
            ("D", S0, 30),
            ("B", S0, float("nan")),
        ],
        *[("A", S1, 4), ("B", S1, 4), ("C", S1, -1), ("D", S1, 2)],
    ),
}

# Two county releases with a national release published between them. The oldest arrives last.
JAN, FEB, MAR, APR = (datetime(2024, month, 9) for month in range(1, 5))
OLD, NATIONAL, NEW = (f"{name}/evci9001_" for name in ("old", "national", "new"))
NATIONAL_VEHICLE_PATH = "national/veh0142.ods"
RELEASE_INPUTS = {
    "region_lookup": TREE,
    "workbooks": [
        (OLD, "county", JAN, APR),
        (NATIONAL, "nation", FEB, FEB),
        (NEW, "county", MAR, MAR),
        ("rejected/evci9001_", "county", APR, APR),
        (NATIONAL_VEHICLE_PATH, "nation", FEB, FEB),
        (VEHICLE_PATH, "county", MAR, APR),
    ],
    "sheet_cells": [
        *make_charger_workbook_cells("old", "C,Cove,8\nB,Beech,1\nA,Ash,20"),
        *make_charger_workbook_cells("national", "C,Cove,5\nD,Dale,4"),
        *make_charger_workbook_cells(
            "new", "C,Cove,10\nC,Cove,9\nD,Dale,[x]\nA,Ash,20", "C,Cove,2\nX,,1"
        ),
        *make_cells("rejected/evci9001_", {"1a": [["No header"]]}),
        *make_vehicle_workbook_cells(
            NATIONAL_VEHICLE_PATH,
            "C,Cars,b,private,45",
            "C,Cars,h,private,5",
            "D,Cars,b,,[c]",
        ),
        *make_vehicle_workbook_cells(
            VEHICLE_PATH, "C,Cars,b,company,10", "C,,b,private,30", "C,Total,b,Total,41"
        ),
    ],
}
EXAMPLE_INPUTS = {
    "sheet_cells": make_cells(CHARGER_PATH, charger_sheets()),
    "workbooks": [(CHARGER_PATH, "page", JAN, JAN)],
}
