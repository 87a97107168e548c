"""Ingest landed files: spreadsheets into the cell table, CSV files into the region lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.registry import job
from kerbwatt.sources.lookup_files import parse_lookup, read_lookup_files
from kerbwatt.sources.tables import SourceError, read_optional_table
from kerbwatt.sources.warehouse import Warehouse
from kerbwatt.sources.workbook_files import DecodedFiles, read_workbook_files


@job
def decode_workbooks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Store spreadsheet cells with their types and positions, quarantining unreadable files.

    Files are read from ``workbook_dir`` if provided, otherwise from the ``ods_files`` table.
    """
    warehouse = Warehouse(spark, target)
    if warehouse.is_at(data_dir):
        raise SourceError(
            "The new cells would replace the archive's; choose another target"
        )
    decoded = DecodedFiles(read_workbook_files(spark, data_dir, workbook_dir))
    outputs = {
        "sheet_cells": decoded.cells(),
        "sheet_cells_quarantine": decoded.unreadable,
    }
    return warehouse.replace_all(outputs)["sheet_cells"]


def store_lookup(
    warehouse: Warehouse, files: DataFrame, initial_lookup: DataFrame
) -> DataFrame:
    """Replace the region lookup with the records in ``files`` and return the stored table.

    If there are no files, the existing lookup is kept regardless of which job wrote it. If the
    warehouse has no lookup either, it is seeded with ``initial_lookup``.
    """
    if not files.isEmpty():
        return warehouse.replace("region_lookup", parse_lookup(files))
    if warehouse.holds("region_lookup"):
        return warehouse.read("region_lookup")
    return warehouse.replace("region_lookup", initial_lookup)


@job
def load_region_lookup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Replace ``region_lookup`` with a new edition from CSV files, if there is one.

    Files are read from ``lookup_dir`` if provided, otherwise from the ``lookup_files`` table.
    """
    files = read_lookup_files(spark, data_dir, lookup_dir)
    current_lookup = read_optional_table(spark, data_dir, "region_lookup")
    return store_lookup(Warehouse(spark, target), files, current_lookup)
