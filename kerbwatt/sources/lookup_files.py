"""Read and parse region lookup CSV files from a directory or a table of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    octet_length,
    posexplode_outer,
    when,
)

from kerbwatt.functions.delimited import csv_fields, csv_records
from kerbwatt.runtime import repartition_across_cores
from kerbwatt.sources import filesystem
from kerbwatt.sources.tables import SCHEMAS, empty_dataframe, read_optional_table

LOOKUP_COLUMNS = ("region_ons", "region_name", "parent", "parent_ons")
# If any file exceeds this size, records are repartitioned across all cores before field parsing.
LARGE_FILE_BYTES = 2**20
# Strings that spreadsheet programs and data tools use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def read_lookup_files(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Read ``(path, content)`` from ``csv_dir`` if given, or from the ``lookup_files`` table.

    Lookup updates are optional, so a missing directory or table returns an empty DataFrame.
    """
    if csv_dir is None:
        return read_optional_table(spark, data_dir, "lookup_files")
    if not filesystem.exists(spark, csv_dir):
        return empty_dataframe(spark, SCHEMAS["lookup_files"])
    files = spark.read.text(
        csv_dir, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS path", "value AS content")


def parse_lookup(files: DataFrame) -> DataFrame:
    """Parse each CSV record into a lookup row, resolving columns by name from its file's header."""
    records = files.select(csv_records("content").alias("records"))
    with_header = records.withColumn("header", csv_fields(get("records", 0)))
    positions = array(*[array_position("header", name) for name in LOOKUP_COLUMNS])
    data_rows = (
        with_header.select(positions.cast("array<int>").alias("positions"), "records")
        .select("positions", posexplode_outer("records").alias("line", "record"))
        .filter("line > 0")
    )
    if (files.agg(F.max(octet_length("content"))).first()[0] or 0) > LARGE_FILE_BYTES:
        data_rows = repartition_across_cores(data_rows, "line", "record")
    fields = data_rows.select("positions", csv_fields("record").alias("fields"))
    return fields.select(
        *[_field(index).alias(name) for index, name in enumerate(LOOKUP_COLUMNS)]
    )


def _field(index: int) -> Column:
    value = get("fields", col("positions")[index] - 1)
    return when(~value.isin(*NULL_TOKENS), value)
