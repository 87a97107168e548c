"""Small synthetic input tables for tests, with far more data quality issues than real inputs.

They cover cyclic and deep hierarchies, mid-quarter dates, NaN and infinite rates, sheets with
missing cells, shuffled columns and duplicate periods, corrupt files and republished releases.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from tests.examples import CODE, NAME, make_landing_page
from tests.support import Grid, make_cells, ods_from_sheets

CODES = [f"R{number:02}" for number in range(60)] + ["É1", "é1", "😀", "～"]
INVALID_CODES = [None, "", " R03", "r04", "GONE", "É1 "]
NAMES = ["Market", "market ", "Old Portsmouth", 'Ŵyn, "Upper"', "Two\nlines", "", None]
FIGURES = [
    None,
    "[x]",
    "1,234",
    " 12 ",
    "12d",
    "NaN",
    "inf",
    "1.2e+01",
    "-3",
    ".5",
    "0",
    "0",
]
LABEL_SUFFIXES = [
    "",
    "",
    "",
    " [Note 3]",
    "[Note 3] ",
    " [note 3]",
    " [Note 1] [Note 2]",
    "\xa0\n",
]
QUARTERS = [
    date(year, month, 1) for year in (2022, 2023, 2024) for month in (1, 4, 7, 10)
]
START = datetime(2025, 1, 6)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    lookup = _lookup_rows(rng)
    archived_workbooks = _random_workbooks(rng, "old", 36)
    landed_workbooks = _random_workbooks(rng, "new", 12)
    files = [
        (path, START, ods_from_sheets(sheets))
        for path, sheets in landed_workbooks.items()
    ]
    files += [
        ("cut/evci9001_x.ods", START, files[0][2][:200]),
        ("error/veh0142.ods", START, b"<html>Try again later</html>"),
        ("blank/veh0142.ods", START, ods_from_sheets({"VEH0142": [[None]]})),
    ]
    return {
        "region_lookup": lookup,
        "lookup_files": _lookup_files(rng, lookup),
        "charger_counts": _charger_rows(rng, lookup, [None, -1, 0, 0, 400]),
        "charger_rates": _charger_rows(
            rng, lookup, [None, -1.0, float("nan"), float("inf"), 0.0]
        ),
        "vehicle_counts": _vehicle_rows(rng),
        "sheet_cells": [
            cell
            for path, sheets in archived_workbooks.items()
            for cell in make_cells(path, sheets)
            if cell[-1] is not None or rng.random() < 0.5
        ],
        "workbooks": [
            (
                path,
                f"page{rng.randrange(3)}",
                _random_timestamp(rng, 4),
                _random_timestamp(rng, 50),
            )
            for path in [*list(archived_workbooks)[1:], "lost/evci9001_x.ods"]
        ],
        "ods_files": files,
        "landing_pages": _fetch_rows(rng, [path for path, _, _ in files]),
        "processed_files": [
            ("old3", START),
            ("new3", None),
            ("NEW4", START),
            ("gone", None),
        ],
    }


def _random_timestamp(rng: Random, days: int) -> datetime:
    return START + timedelta(days=rng.randrange(days), microseconds=-rng.randrange(2))


def _lookup_rows(rng: Random) -> list[tuple]:
    names = {
        code: rng.choice(NAMES) if rng.random() < 0.2 else f"{code} town"
        for code in CODES
    }
    names[CODES[0]] = "United Kingdom"
    edges = [(CODES[0], None)]
    for index, code in enumerate(CODES[1:], 1):
        in_chain = 35 < index < 60
        edges.append(
            (code, CODES[index - 1 if in_chain else rng.randrange(min(index, 9))])
        )
    edges += [
        ("R20", "R02"),
        ("R21", "R20"),
        ("R22", "R21"),
        ("R20", "R22"),
        ("R21", "R22"),
    ]
    edges += [
        ("R25", "R25"),
        ("😀", "～"),
        ("～", "😀"),
        ("R26", "GONE"),
        ("R27", "GONE"),
    ]
    edges += [(None, "R05"), (None, None), ("R30", None)]
    rows = [
        (code, names.get(code), names.get(parent), parent) for code, parent in edges
    ]
    return rows + rng.sample(rows, 4) + [("R07", "Alias", "Misspelt", "R01")]


def _lookup_files(rng: Random, lookup: list[tuple]) -> list[tuple]:
    new_lookup = [row for row in lookup if rng.random() > 0.08]
    new_lookup += [
        (rng.choice([*CODES, "GONE", "NEW"]), "NA", "x", rng.choice(CODES))
        for _ in range(6)
    ]
    files = [("empty.csv", "")]
    for part in range(3):
        column_order = rng.sample(range(4), 4)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
        for row in [
            ("region_ons", "region_name", "parent", "parent_ons"),
            *new_lookup[part::3],
        ]:
            writer.writerow([row[index] for index in column_order] + ["remark"] * part)
        files.append((f"part{part}.csv", "﻿" * (part % 2) + buffer.getvalue()))
    return files


def _charger_rows(rng: Random, lookup: list[tuple], edge_values: list) -> list[tuple]:
    value_type = type(edge_values[1])
    rows = []
    for code in rng.sample(CODES, 50) + INVALID_CODES:
        count = rng.randrange(12)
        for quarter in [
            *QUARTERS,
            None,
            date(2023, 5, 31),
            date(2023, 2, 28),
            date(2023, 9, 30),
        ]:
            count += rng.choice([0, 0, 0, 0, 2])
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                total = (
                    rng.choice(edge_values)
                    if rng.random() < 0.15
                    else value_type(count)
                )
                fast = (
                    rng.choice(edge_values)
                    if rng.random() < 0.15
                    else value_type(count // 3)
                )
                name = lookup[11][1] if code == "GONE" else rng.choice(NAMES)
                rows.append((code, name, quarter, total, fast))
    return rows


def _vehicle_rows(rng: Random) -> list[tuple]:
    days = [quarter - timedelta(days=1) for quarter in QUARTERS] + [date(2024, 8, 15)]
    return [
        (code, day, fuel, rng.choice([0, 0, 1, 15, 15, rng.randrange(500)]))
        for code in rng.sample(CODES, 45) + INVALID_CODES[1:]
        for day in days
        for fuel in ("Battery electric", "Battery electric ", "Range extender")
        if rng.random() < 0.55
    ]


def _fetch_rows(rng: Random, paths: list[str]) -> list[tuple]:
    pages = [None, "", "<p>Down for repairs</p>", '<a href="evci9001_x.ods">']
    pages += [make_landing_page(*rng.sample(paths, 4)) for _ in range(30)]
    return [
        (
            page_id,
            f"page{rng.randrange(16)}",
            _random_timestamp(rng, 16),
            rng.choice(pages),
        )
        for page_id in rng.sample(range(1000), 120)
    ]


def _random_workbooks(
    rng: Random, prefix: str, count: int
) -> dict[str, dict[str, Grid]]:
    workbooks = {}
    for index in range(count):
        is_vehicle_workbook = index % 3 == 2
        sheets = (
            {"VEH0142": _vehicle_sheet(rng)}
            if is_vehicle_workbook
            else _charger_sheets(rng)
        )
        if rng.random() < 0.4:
            _apply_layout_drift(rng, sheets)
        name = "veh0142.ods" if is_vehicle_workbook else "evci9001_x.ods"
        workbooks[f"{prefix}{index}/{name}"] = {
            **sheets,
            "Cover": [["Published", START.date()]],
        }
    workbooks[f"evci9001_{prefix}.ods"] = _charger_sheets(rng)
    workbooks[f"{prefix}1/other.ods"] = _charger_sheets(rng)
    return workbooks


def _apply_layout_drift(rng: Random, sheets: dict[str, Grid]) -> None:
    for name in rng.sample(list(sheets), min(2, len(sheets))):
        grid = sheets.pop(name)
        variants = [
            [["Moved"], *grid],
            [*grid, ["A footnote"]],
            [*grid, [None] * 15 + ["Stray"]],
        ]
        variants += [[row[:5] for row in grid], grid[:2], None]
        if replacement := rng.choice(variants):
            sheets[name] = replacement


def _random_figures(rng: Random, count: int) -> list:
    return [
        (
            rng.choice(FIGURES)
            if rng.random() < 0.3
            else rng.choice([3, 3, 16, 19.125, 1.015])
        )
        for _ in range(count)
    ]


def _build_titled_sheet(
    header_row: int, rows: Grid, rng: Random, num_shuffled_cols: int
) -> Grid:
    column_order = rng.sample(range(num_shuffled_cols), num_shuffled_cols)
    reordered = [
        [row[index] for index in column_order] + row[num_shuffled_cols:] if row else row
        for row in rows
    ]
    return [["A title"], *[[] for _ in range(header_row - 2)], *reordered]


def _region_sheet(rng: Random, code_header: str, periods: list[str]) -> Grid:
    rows = [[code_header, NAME, *rng.sample(periods, rng.randint(3, len(periods)))]]
    for code in rng.choices([*CODES[:6], None, " R03"], k=rng.randrange(9)):
        name = rng.choice(["Market", "Old Portsmouth", "portsmouth"])
        name += rng.choice(LABEL_SUFFIXES)
        row = [
            code,
            rng.choice([name, name, None]),
            *_random_figures(rng, len(rows[0]) - 2),
        ]
        rows.append(row if rng.random() < 0.9 else [])
    return _build_titled_sheet(3, rows, rng, 4)


def _dated_rows(rng: Random, width: int, year_suffixes: list[str]) -> Grid:
    months = ["January", "APRIL [Note 2]", " july\xa0", "[a]October[b]"]
    return [
        [
            f"2023{rng.choice(year_suffixes)}",
            rng.choice(months),
            *_random_figures(rng, width - 2),
        ]
        for _ in range(rng.randrange(6))
    ]


def _charger_sheets(rng: Random) -> dict[str, Grid]:
    months = ["Jan-23", "APR-23", "Apr-23 [Note 2]", "\xa0Jul-23", "Oct-91", "Oct-23"]
    annotated_months = [
        "January-23 (25kW+)",
        "Apr-23",
        "April-23 (a) (b) [Note 4]",
        "Oct-91",
        "Jan-24",
    ]
    speed_rows = [["Year [Note 1]", "Month", *"ABCD"]] + [
        [2014, "Year end", 1, 1, 1, 1]
    ] * 7
    location_header = ["Year", "Month", *"ABCD", "Total", None, "Later", "Remarks"][
        : rng.randint(7, 10)
    ]
    rural_urban_rows = [
        [
            "Rural urban classification [Note 1]",
            date(2023, 10, 15),
            "Oct-23",
            "jan-24 [x]",
        ]
    ]
    labels = [
        f"Total charging devices in {kind} areas [Note 1]"
        for kind in ("rural", "urban")
    ]
    for label in rng.choices(
        [*labels, *labels, "Unknown classification", None], k=rng.randrange(8)
    ):
        rural_urban_rows.append([label, *_random_figures(rng, 3)])
    return {
        "1a": _region_sheet(rng, CODE, months),
        "1b": _region_sheet(rng, CODE, annotated_months),
        "2a": _region_sheet(rng, f"{CODE} [Note 5]", months),
        "2b": _region_sheet(rng, CODE, annotated_months),
        "4": _build_titled_sheet(
            4, speed_rows + _dated_rows(rng, 7, ["", " [Note 3]"]), rng, 2
        ),
        "5": _build_titled_sheet(
            4, [location_header, *_dated_rows(rng, len(location_header), [""])], rng, 0
        ),
        "6a": _build_titled_sheet(4, rural_urban_rows, rng, 3),
    }


def _vehicle_sheet(rng: Random) -> Grid:
    header = [
        "Units",
        "BodyType",
        "Fuel",
        "Keepership",
        "ONS Sort",
        "ONS Code",
        "ONS Geography",
    ]
    rows = [[*header, "2024 Q1", "2024 Q1", "2019 Q4", "2019 Q3"]]
    for _ in range(rng.choice([0, 40, 40, 40])):
        body_type = rng.choice(["Cars", "CARS", "Total", None])
        fuel = rng.choice(
            [
                "BATTERY ELECTRIC",
                "battery electric",
                "électric ",
                "Total",
                "TOTAL",
                None,
            ]
        )
        keepership = rng.choice(["PRIVATE", "Private", "Total", None])
        code = rng.choice(["R00", "R01", "R20", "R21", "R40", "GONE", "[z]", None])
        rows.append(
            [
                "Number",
                body_type,
                fuel,
                keepership,
                1,
                code,
                "Somewhere",
                *_random_figures(rng, 4),
            ]
        )
    return _build_titled_sheet(5, rows, rng, 7)
