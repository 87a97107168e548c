"""Tests for loading ODS and CSV files from tables and directories."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array, when

from kerbwatt.plans.loading.files import decode_workbooks, load_region_lookup
from kerbwatt.sources import opendocument
from kerbwatt.sources.lookup_files import parse_lookup
from kerbwatt.sources.tables import SourceError
from kerbwatt.sources.workbook_files import DecodedFiles
from tests import brute_force
from tests.examples import LOOKUP
from tests.support import (
    assert_same_rows,
    make_dataframe,
    largest_task_share,
    ods_from_xml,
    ods_from_sheets,
    read_rows,
    collect_rows,
    write_tables,
)

COMPLEX_SHEET_XML = """
<table:table table:name="s">
  <table:table-row table:number-rows-repeated="1"><table:table-cell/></table:table-row>
  <table:table-header-rows><table:table-row>
    <table:table-cell table:number-columns-spanned="2" office:value-type="string">
      <office:annotation><text:p>left out</text:p></office:annotation>
      <text:p> a<text:s text:c="2"/><text:span>b<text:s/>c</text:span>&amp;</text:p>
      <text:p>d<text:tab/>e<text:line-break/></text:p>
    </table:table-cell>
    <table:covered-table-cell/>
    <table:table-cell office:value-type="percentage"
      office:value="0.50"><text:p>50%</text:p></table:table-cell>
    <table:table-cell table:number-columns-repeated="16000"/>
  </table:table-row></table:table-header-rows>
  <table:table-row table:number-rows-repeated="2">
    <table:table-cell table:number-columns-repeated="2"
      office:value-type="boolean" office:boolean-value="true"/>
  </table:table-row>
  <table:table-row>
    <table:table-cell office:value-type="date" office:date-value="2023-10-15T09:30:00"/>
    <table:table-cell office:value-type="time" office:time-value="PT09H30M00S"/>
    <table:table-cell office:value-type="string"/>
    <table:table-cell><text:p>untyped</text:p></table:table-cell>
  </table:table-row>
  <table:table-row table:number-rows-repeated="1048000"><table:table-cell/></table:table-row>
</table:table>
<table:table table:name="blank"><table:table-row><table:table-cell/></table:table-row></table:table>
"""


@pytest.mark.parametrize("chunk_bytes", [7, opendocument.CHUNK_BYTES])
def test_decodes_repeated_cells_merged_cells_and_text(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(opendocument, "CHUNK_BYTES", chunk_bytes)
    decoded = DecodedFiles(
        make_dataframe(
            spark,
            "path string, content binary",
            [("p", ods_from_xml(COMPLEX_SHEET_XML))],
        )
    )
    empty_cell = ("empty", None)
    true_cell = ("boolean", "true")
    grid = [
        [empty_cell, empty_cell, empty_cell],
        [("string", " a  b c&\nd\te\n"), empty_cell, ("number", "0.50")],
        [true_cell, true_cell, empty_cell],
        [true_cell, true_cell, empty_cell],
        [("date", "2023-10-15T09:30:00"), ("time", "PT09H30M00S"), ("string", "")],
    ]
    expected = [
        ("p", "s", row_no, col_no, *cell)
        for row_no, row in enumerate(grid, 1)
        for col_no, cell in enumerate(row, 1)
    ]
    assert_same_rows(decoded.cells(), expected)
    assert decoded.unreadable.isEmpty()


def make_repeated_cells_ods(
    num_rows: int, num_blank_cols: int, num_value_cols: int
) -> bytes:
    return ods_from_xml(
        f'<table:table table:name="s"><table:table-row table:number-rows-repeated="{num_rows}">'
        f'<table:table-cell table:number-columns-repeated="{num_blank_cols}"/>'
        f'<table:table-cell table:number-columns-repeated="{num_value_cols}"'
        ' office:value-type="float" office:value="1"/></table:table-row></table:table>'
    )


def test_decodes_cells_beyond_column_65536(spark):
    decoded = DecodedFiles(
        make_dataframe(
            spark, "ods_files", [("p", None, make_repeated_cells_ods(1, 65_535, 2))]
        )
    )
    populated_cols = collect_set(when(col("value") == "1", col("col_no")))
    actual = decoded.cells().agg(count("*"), sort_array(populated_cols)).first()
    assert actual == (65_537, [65_536, 65_537])
    values_df = decoded.sheets().rows.selectExpr(
        "values[65535]", "values[65536]", "values[65537]"
    )
    assert collect_rows(values_df) == [(None, "1", "1")]


def test_repeated_rows_are_expanded_across_partitions(spark):
    files_df = make_dataframe(
        spark, "ods_files", [("p", None, make_repeated_cells_ods(500_000, 1, 2))]
    )
    cells_df = DecodedFiles(files_df).cells()
    totals = cells_df.agg(count("*"), count("value"), F.sum("row_no")).first()
    assert totals == (1_500_000, 1_000_000, 3 * sum(range(500_001)))
    assert largest_task_share(cells_df) < 0.25


def test_decoded_cells_match_dom_parser(spark, data_dir):
    files = read_rows(data_dir, "ods_files")
    expected = [
        cell for path, _, content in files for cell in brute_force.cells(path, content)
    ]
    assert_same_rows(decode_workbooks(spark, data_dir), expected)


def test_corrupt_landing_files_are_fully_quarantined(spark, tmp_path):
    # All files except the first are intentionally invalid.
    files = {
        "r 1/good.ods": ods_from_sheets({"s": [["x"]]}),
        "r2/cut.ods": ods_from_sheets({"s": [["x"]]})[:60],
        "r3/late_damage.ods": ods_from_xml(
            COMPLEX_SHEET_XML + " " * 100_000 + "<unclosed>"
        ),
        "r4/no_cells.ods": ods_from_sheets({"s": []}),
        "r5/endless.ods": ods_from_xml(
            COMPLEX_SHEET_XML.replace('repeated="2"', 'repeated="9999999999"')
        ),
    }
    for path, content in files.items():
        (tmp_path / "landing" / path).parent.mkdir(parents=True)
        (tmp_path / "landing" / path).write_bytes(content)

    cells_df = decode_workbooks(
        spark, tmp_path, tmp_path / "out", str(tmp_path / "landing")
    )

    assert collect_rows(cells_df) == [("r 1/good.ods", "s", 1, 1, "string", "x")]
    reasons = dict(read_rows(tmp_path / "out", "sheet_cells_quarantine"))
    assert sorted(reasons) == list(files)[1:]
    assert all(reasons.values())


def test_decoding_does_not_overwrite_archive(spark, tmp_path):
    archived_cells = [("p", "s", 1, 1, "string", "x")]
    input_dir = write_tables(tmp_path, sheet_cells=archived_cells, ods_files=[])
    with pytest.raises(SourceError, match="another target"):
        decode_workbooks(spark, input_dir, f"file:{input_dir}/")
    assert read_rows(input_dir, "sheet_cells") == archived_cells


def test_lookup_rows_match_csv_reader(spark, data_dir):
    expected = brute_force.parse_lookup_rows(read_rows(data_dir, "lookup_files"))
    assert_same_rows(load_region_lookup(spark, data_dir), expected)


def test_parse_lookup_handles_csv_edge_cases(spark):
    long_name = 'x,\n"' * 50_000
    escaped_name = long_name.replace('"', '""')
    files = [
        (
            "a",
            '﻿\n"region_name",extra,region_ons\r\n"a,""b""\r\n\r\nc",,007\r\n\r\n,,\r\n""\r\n',
        ),
        ("b", 'region_ons,parent\n"NA", NA\n5" disc,"x"y,surplus\nna\nna'),
        ("c", f'region_name\n"{escaped_name}"'),
        ("d", "﻿"),
        ("e", "region_ons\n"),
    ]
    expected = [
        ("007", 'a,"b"\r\n\r\nc', None, None),
        *[(None, None, None, None)] * 2,
        (None, None, " NA", None),
        ('5" disc', None, "xy", None),
        *[("na", None, None, None)] * 2,
        (None, long_name, None, None),
    ]
    assert_same_rows(
        parse_lookup(make_dataframe(spark, "lookup_files", files)), expected
    )


def test_lookup_is_overwritten_only_when_directory_has_files(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", region_lookup=LOOKUP)
    target_dir = tmp_path / "out"
    (tmp_path / "none").mkdir()
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "top.csv").write_text(
        "﻿parent_ons,region_ons\nUK,ÎLE\n", "utf-8"
    )
    new_lookup = [("ÎLE", None, None, "UK")]

    assert_same_rows(load_region_lookup(spark, input_dir, target_dir), LOOKUP)
    for subdir in ("csv", "none", "missing"):
        assert (
            collect_rows(
                load_region_lookup(spark, input_dir, target_dir, str(tmp_path / subdir))
            )
            == new_lookup
        )


def test_in_place_load_without_files_preserves_lookup(spark, tmp_path):
    input_dir = write_tables(tmp_path, region_lookup=LOOKUP)
    assert_same_rows(load_region_lookup(spark, input_dir, input_dir), LOOKUP)
    assert [path.is_file() for path in tmp_path.iterdir()] == [True]


def test_large_csv_is_parsed_across_partitions(spark):
    content = "region_ons,region_name\n" + 'A,"A region, with a comma"\n' * 50_000
    lookup_df = parse_lookup(
        make_dataframe(spark, "lookup_files", [("all.csv", content)])
    )
    assert collect_rows(lookup_df.groupBy("region_name").count()) == [
        ("A region, with a comma", 50_000)
    ]
    assert largest_task_share(lookup_df) < 0.25
