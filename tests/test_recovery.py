from datetime import date

from kerbwatt.plans.loading.facts import FACT_TABLES
from kerbwatt.plans.loading.recovery import recover_drifted_layouts
from tests.examples import CHARGER_PATH, VEHICLE_PATH, charger_sheets, vehicle_sheets
from tests.support import (
    assert_same_rows,
    make_cells,
    run_reference_sql,
    read_rows,
    collect_rows,
    write_tables,
)


def with_third_period(sheets: dict, header: str) -> dict:
    for row, value in zip(sheets["6a"][3:], [header, "30", "70", "0", "100"]):
        row.append(value)
    return sheets


def test_drifted_workbooks_produce_same_tables_as_originals(spark, tmp_path):
    original_cells = make_cells(
        CHARGER_PATH, with_third_period(charger_sheets(), "Apr-24")
    )
    original_cells += make_cells(VEHICLE_PATH, vehicle_sheets())

    chargers = with_third_period(charger_sheets(), "Latest")
    vehicles = vehicle_sheets()
    chargers["1a"][:0] = [["Devices by region code and region name"], []]
    chargers["1b"][2] = ["Area code", "AREA NAME", "April 2023 (25kW+)", "Jul-2023"]
    del chargers["2a"][0]
    chargers["4"] += [["Source: operator returns"]]
    chargers["5"][4][:2] = ["2024 [Note 3]", "Jan"]
    vehicles["VEH0142"][4][1] = "Body type"
    vehicles["VEH0142"][4][7:9] = ["2023 Q2 [Note 1]", "Q4 2019"]
    drifted_cells = make_cells(CHARGER_PATH, chargers) + make_cells(
        VEHICLE_PATH, vehicles
    )
    drifted_cells += make_cells("sound/evci9001_", charger_sheets())
    drifted_cells += make_cells(
        "hopeless/evci9001_", with_third_period(charger_sheets(), "Change")
    )

    recover_drifted_layouts(
        spark, write_tables(tmp_path / "drifted", sheet_cells=drifted_cells), tmp_path
    )

    original_dir = write_tables(tmp_path / "original", sheet_cells=original_cells)
    for table in FACT_TABLES:
        expected = run_reference_sql(f"load_{table}", original_dir)
        assert_same_rows(read_rows(tmp_path, f"recovered_{table}"), expected)
    assert read_rows(tmp_path, "recovered_quarantine") == [
        ("hopeless/evci9001_", "6a", "bad_period")
    ]
    assert {
        (CHARGER_PATH, "1a", "bad_header", "found the header in row 5"),
        (CHARGER_PATH, "4", "bad_period", "reread dates"),
    } < set(read_rows(tmp_path, "layout_repairs"))


def test_invalid_or_duplicate_period_header_quarantines_workbook(spark, tmp_path):
    invalid_headers = [
        "% change since Apr-23",
        "Market 25",
        "January 2024",
        "Change since latest",
    ]
    cells = [
        cell
        for header in [*invalid_headers, "April 30, 2024"]
        for cell in make_cells(
            f"{header}/evci9001_", with_third_period(charger_sheets(), header)
        )
    ]

    recovered_df = recover_drifted_layouts(
        spark, write_tables(tmp_path, sheet_cells=cells), tmp_path
    )

    latest_period_df = (
        recovered_df.filter("table_name = 'urban_rural'")
        .groupBy("path")
        .agg({"period": "max"})
    )
    assert collect_rows(latest_period_df) == [
        ("April 30, 2024/evci9001_", date(2024, 4, 1))
    ]
    expected_quarantine = [
        (f"{header}/evci9001_", "6a", "bad_period") for header in invalid_headers
    ]
    assert_same_rows(read_rows(tmp_path, "recovered_quarantine"), expected_quarantine)


def test_missing_sheets_do_not_block_recovery_of_other_sheets(spark, tmp_path):
    sheets = charger_sheets()
    del sheets["2b"], sheets["5"]
    input_dir = write_tables(tmp_path, sheet_cells=make_cells(CHARGER_PATH, sheets))

    recovered_rows = collect_rows(
        recover_drifted_layouts(spark, input_dir).select(
            "table_name", "measure", "figure"
        )
    )

    rates = {
        measure: value
        for table, measure, value in recovered_rows
        if table == "chargers_per_100k"
    }
    assert rates == {"all_chargers": 19.12, "fast_chargers": None}
    assert {table for table, _, _ in recovered_rows} == {
        "chargers",
        "chargers_per_100k",
        "devices_speeds",
        "urban_rural",
    }


def test_every_rejected_sample_workbook_is_recovered(spark, sample_dir, tmp_path):
    validation_results = collect_rows(
        run_reference_sql("validate_workbooks", sample_dir)
    )
    rejected_paths = {
        (path,) for path, _, status, _, _ in validation_results if status != "ok"
    }
    recovered_df = recover_drifted_layouts(spark, sample_dir, tmp_path)
    assert rejected_paths
    assert_same_rows(recovered_df.select("path").distinct(), rejected_paths)
    assert read_rows(tmp_path, "recovered_quarantine") == []
