"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import io
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from kerbwatt.definitions import build_query
from kerbwatt.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
Grid = list[list]


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a DDL string or an input table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), table_path(data_dir, name))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(table_path(data_dir, table_name)))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality of rows, with a tolerance for floating-point summation order."""
    actual = _sort_rows(collect_rows(actual))
    expected = _sort_rows(collect_rows(expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    common_length = min(len(actual), len(expected))
    assert len(actual) == len(
        expected
    ), f"extra {actual[common_length:][:3]}, missing {expected[common_length:][:3]}"


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if Path(table_path(data_dir, table)).exists():
                connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(build_query(query_name)))


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    actual = result_df.toArrow()
    expected = run_reference_sql(query_name, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def sheet(header_row: int, csv_text: str) -> Grid:
    """Build a sheet from CSV text, prepending title rows so the header is on ``header_row``."""
    rows = csv.reader(line.strip(" ") for line in csv_text.strip().split("\n"))
    title_rows = [["A title"] for _ in range(header_row - 1)]
    return title_rows + [[value or None for value in row] for row in rows]


def _cell_type(value) -> str:
    return {type(None): "empty", str: "string", date: "date"}.get(type(value), "number")


def make_cells(path: str, sheets: Mapping[str, Grid]) -> list[tuple]:
    """Return a workbook's cells. Short rows are not padded; an empty row yields one empty cell."""
    return [
        (
            path,
            name,
            row_no,
            col_no,
            _cell_type(value),
            None if value is None else str(value),
        )
        for name, grid in sheets.items()
        for row_no, row in enumerate(grid, 1)
        for col_no, value in enumerate(row or [None], 1)
    ]


def ods_from_xml(tables_xml: str) -> bytes:
    """Build an ODS file from ``table:table`` XML elements."""
    namespaces = " ".join(
        f'xmlns:{prefix}="urn:oasis:names:tc:opendocument:xmlns:{prefix}:1.0"'
        for prefix in ("office", "table", "text")
    )
    content = (
        f"<office:document-content {namespaces}><office:body><office:spreadsheet>{tables_xml}"
        "</office:spreadsheet></office:body></office:document-content>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("content.xml", content)
    return buffer.getvalue()


def ods_from_sheets(sheets: Mapping[str, Grid]) -> bytes:
    """Serialize the sheets as an ODS file."""
    templates = {
        "empty": ">",
        "string": 'office:value-type="string"><text:p>{}</text:p>',
        "date": 'office:value-type="date" office:date-value="{}">',
        "number": 'office:value-type="float" office:value="{}">',
    }

    def serialize_row(row: list) -> str:
        cells = (
            templates[_cell_type(value)].format(escape(str(value))) for value in row
        )
        cells_xml = "".join(
            f"<table:table-cell {cell}</table:table-cell>" for cell in cells
        )
        return f"<table:table-row>{cells_xml}</table:table-row>"

    return ods_from_xml(
        "".join(
            f'<table:table table:name="{name}">{"".join(map(serialize_row, grid))}</table:table>'
            for name, grid in sheets.items()
        )
    )
