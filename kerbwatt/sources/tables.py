"""Input table schemas and readers. Each table is stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbwatt.sources import filesystem

SCHEMAS = {
    "landing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "processed_files": "filename string, processed_at timestamp_ntz",
    "ods_files": "path string, landed_at timestamp_ntz, content binary",
    "workbooks": "path string, url string, published_at timestamp_ntz, landed_at timestamp_ntz",
    "sheet_cells": "path string, sheet string, row_no int, col_no int, kind string, value string",
    "lookup_files": "path string, content string",
    "region_lookup": "region_ons string, region_name string, parent string, parent_ons string",
    "charger_counts": (
        "region_ons string, region_name string, quarter date,"
        " all_chargers bigint, fast_chargers bigint"
    ),
    "charger_rates": (
        "region_ons string, region_name string, quarter date,"
        " all_chargers double, fast_chargers double"
    ),
    "vehicle_counts": "region_ons string, quarter date, fuel_type string, vehicles bigint",
}
# Warehouse names of the three metric tables, as written by a refresh and read by the dashboard.
WAREHOUSE_NAMES = {
    "charger_counts": "chargers",
    "charger_rates": "chargers_per_100k",
    "vehicle_counts": "ev_registrations",
}


class SourceError(ValueError):
    """Raised when an input table is missing, lacks required columns or would be lost."""


def table_path(folder: str, name: str) -> str:
    """Return the path of a table under ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    ``folder`` may also be a refreshed warehouse, in which case its fact tables are the input.
    Their metrics stay doubles, since workbook values may be fractional or overflow an integer.
    """
    path = _resolve_table_path(spark, folder, name)
    if path == table_path(folder, name):
        return spark.read.schema(SCHEMAS[name]).parquet(filesystem.escape_glob(path))
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return spark.read.parquet(filesystem.escape_glob(path)).select(*columns)


def _resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    input_path = table_path(folder, name)
    if name not in WAREHOUSE_NAMES or filesystem.exists(spark, input_path):
        return input_path
    warehouse_path = table_path(folder, WAREHOUSE_NAMES[name])
    return warehouse_path if filesystem.exists(spark, warehouse_path) else input_path


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    if filesystem.exists(spark, table_path(folder, name)):
        return read_table(spark, folder, name)
    return empty_dataframe(spark, SCHEMAS[name])


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    fields = StructType.fromDDL(schema)
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)


def require_tables(spark: SparkSession, folder: str, *names: str) -> None:
    """Raise ``SourceError`` unless the tables exist and have all their declared columns.

    Reading with a declared schema would silently fill a missing column with nulls.
    """
    errors = []
    for name in names:
        path = _resolve_table_path(spark, folder, name)
        if not filesystem.exists(spark, path):
            errors.append(f"{name} is missing")
            continue
        actual = spark.read.parquet(filesystem.escape_glob(path)).columns
        expected = StructType.fromDDL(SCHEMAS[name]).names
        errors += [
            f"{name} lacks {column}" for column in expected if column not in actual
        ]
    if errors:
        raise SourceError(f"In {folder}: {'; '.join(errors)}")
