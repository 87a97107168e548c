"""Tests for the fact tables built from example workbooks with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from kerbwatt.operators.closure import transitive_closure
from kerbwatt.operators.sheets import ValidatedSheets, Sheets
from kerbwatt.plans.dashboard.provision import charger_load, compute_combined_totals
from kerbwatt.plans.hierarchy.models import atomic_chargers, filter_atomic_vehicles
from kerbwatt.plans.loading import facts
from kerbwatt.plans.loading.layouts import LAYOUTS
from tests.examples import (
    CHARGER_PATH,
    LOOKUP,
    VEHICLE_PATH,
    charger_sheets,
    vehicle_sheets,
)
from tests.support import (
    assert_same_rows,
    make_cells,
    make_dataframe,
    read_rows,
    collect_rows,
    write_tables,
)

APRIL, JULY = date(2023, 4, 1), date(2023, 7, 1)
OCTOBER = date(2023, 10, 1)
JANUARY = date(2024, 1, 1)


@pytest.fixture(scope="module")
def checked(spark):
    cells = make_cells(CHARGER_PATH, charger_sheets()) + make_cells(
        VEHICLE_PATH, vehicle_sheets()
    )
    return ValidatedSheets(
        Sheets.from_cells(make_dataframe(spark, "sheet_cells", cells)), LAYOUTS
    )


@pytest.fixture(scope="module")
def closure(spark):
    return transitive_closure(make_dataframe(spark, "region_lookup", LOOKUP))


def collect_shares(df, category_col: str) -> dict:
    return {
        (day, category): share
        for day, category, share in collect_rows(
            df.select("date", category_col, "proportion")
        )
    }


def test_fact_tables_match_declared_schemas(checked):
    for table in facts.FACT_TABLES.values():
        expected_schema = StructType.fromDDL(table.schema)
        assert (
            table.build(checked).schema.simpleString() == expected_schema.simpleString()
        )


def test_chargers_joins_sheets_applies_corrections_and_derives_non_fast_counts(checked):
    rows = collect_rows(facts.chargers(checked).drop("path"))
    assert len(rows) == 14
    assert {
        ("ISL", "Isles", APRIL, 10, None, None),
        ("POR", "Portsmouth", APRIL, 40, 7, 33),
        ("POR", "Portsmouth", JULY, 48, 9, 39),
        ("ASH", "Ashby", APRIL, None, None, None),
    } < set(rows)


def test_atomic_chargers_excludes_parent_even_if_child_counts_are_suppressed(
    checked, closure
):
    atomic_df = atomic_chargers(facts.chargers(checked), closure)
    assert_same_rows(
        atomic_df.groupBy("quarter").sum("all_chargers"), [(APRIL, 50), (JULY, 130)]
    )


def test_rates_are_rounded_and_not_corrected(checked):
    expected = (CHARGER_PATH, "POR", "Portsmouth", APRIL, 19.12, 1.01, 18.11)
    assert collect_rows(facts.chargers_per_100k(checked)) == [expected]


def test_speed_shares_skip_early_rows_and_suppressed_counts(checked):
    expected = {
        OCTOBER: [0.062, 0.562, 0.25, 0.125],
        JANUARY: [None, 0.6, 0.3, 0.1],
        date(2024, 4, 1): [None] * 4,
    }
    bands = ["Slow", "Fast", "Rapid", "Ultra rapid"]
    assert collect_shares(
        facts.FACT_TABLES["devices_speeds"].build(checked), "speed"
    ) == {
        (day, band): share
        for day, shares in expected.items()
        for band, share in zip(bands, shares)
    }


def test_location_shares_ignore_published_total(checked):
    assert collect_shares(
        facts.FACT_TABLES["devices_locations"].build(checked), "location"
    ) == {
        (JANUARY, "on street"): 0.3,
        (JANUARY, "destination"): 0.5,
        (JANUARY, "en-route"): 0.15,
        (JANUARY, "other"): 0.05,
    }


def test_area_shares_parse_date_and_text_headers(checked):
    assert collect_shares(
        facts.FACT_TABLES["urban_rural"].build(checked), "area_type"
    ) == {
        (OCTOBER, "Rural"): 0.2,
        (OCTOBER, "Urban"): 0.78,
        (OCTOBER, "Unknown"): 0.02,
        (JANUARY, "Rural"): 0.25,
        (JANUARY, "Urban"): 0.75,
        (JANUARY, "Unknown"): None,
    }


def test_vehicles_are_summed_and_filtered_to_atomic_regions_across_fuels(
    checked, closure
):
    first_quarter = date(2019, 12, 31)
    latest_quarter = date(2023, 6, 30)
    atomic_rows = [
        ("ISL", first_quarter, "Battery electric", 3),
        ("ISL", latest_quarter, "Battery electric", 36),
        ("POR", first_quarter, "Battery electric", 40),
        ("POR", latest_quarter, "Battery electric", 480),
    ]
    ancestor_rows = [
        ("NOR", first_quarter, "Plug-in hybrid", 0),
        ("NOR", latest_quarter, "Plug-in hybrid", 25),
    ]
    vehicles_df = facts.ev_registrations(checked)
    assert_same_rows(vehicles_df.drop("path"), atomic_rows + ancestor_rows)
    assert_same_rows(filter_atomic_vehicles(vehicles_df, closure), atomic_rows)


def test_vehicles_join_chargers_on_calendar_quarter(checked, closure):
    load_df = charger_load(
        compute_combined_totals(
            facts.chargers(checked), facts.ev_registrations(checked), closure
        )
    )
    ratios_df = load_df.dropna().select("region_ons", "vehicles_per_charger")
    assert_same_rows(
        ratios_df, [("POR", 12.0), ("NOR", 12.0), ("ISL", 3.6), ("UK", 10.32)]
    )


def test_load_overwrites_table_and_records_quarantine_reasons(spark, tmp_path):
    missing_sheet, bad_header, bad_period, missing_unused_sheet = (
        charger_sheets() for _ in range(4)
    )
    del missing_sheet["1b"], missing_unused_sheet["2a"]
    bad_header["1a"].insert(0, ["An extra title"])
    bad_period["1b"][2][2] = "Jan-2024"
    workbooks = {
        "missing": missing_sheet,
        "moved": bad_header,
        "undated": bad_period,
        "fit": missing_unused_sheet,
    }
    cells = [
        cell
        for name, sheets in workbooks.items()
        for cell in make_cells(f"{name}/evci9001_", sheets)
    ]
    initial_dir = write_tables(
        tmp_path / "earlier", sheet_cells=make_cells(CHARGER_PATH, charger_sheets())
    )

    facts.load_chargers(spark, initial_dir, tmp_path / "out")
    facts.load_chargers(
        spark, write_tables(tmp_path / "later", sheet_cells=cells), tmp_path / "out"
    )

    assert {row[0] for row in read_rows(tmp_path / "out", "chargers")} == {
        "fit/evci9001_"
    }
    assert sorted(read_rows(tmp_path / "out", "chargers_quarantine")) == [
        ("missing/evci9001_", "1b", "missing_sheet"),
        ("moved/evci9001_", "1a", "bad_header"),
        ("undated/evci9001_", "1b", "bad_period"),
    ]
