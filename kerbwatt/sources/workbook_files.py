"""Read and decode OpenDocument spreadsheets from a folder or a table of binary files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    replace,
    sequence,
    sha2,
    substr,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbwatt.operators.joins import join_skewed
from kerbwatt.operators.sheets import SHEET_KEYS, Sheets
from kerbwatt.runtime import (
    checkpoint,
    repartition_small_scan,
    stage,
    stage_partitioned,
)
from kerbwatt.sources import filesystem, opendocument
from kerbwatt.sources.arrivals import build_file_stream_reader
from kerbwatt.sources.tables import read_table

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(opendocument)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FOLDER_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.ods"}
# Sheets with more cells than this are split into row chunks and expanded across multiple tasks.
CELLS_PER_TASK = 250_000
CELLS_PER_CHUNK = 10_000
MAX_TASKS_PER_CORE = 64
# Placeholder name shared by all of a file's sheets that were not requested.
OTHER_SHEETS = "other_sheets"


def read_workbook_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read ``(path, content)`` from the files under ``folder``, or ``ods_files`` if omitted."""
    if folder is None:
        return read_table(spark, data_dir, "ods_files").select("path", "content")
    return _relativize_paths(
        folder,
        spark.read.load(folder, "binaryFile", BINARY_FILE_SCHEMA, **FOLDER_OPTIONS),
    )


def read_workbook_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(path, content)`` as a stream of the files that arrive under ``folder``."""
    files = build_file_stream_reader(spark).load(
        folder, "binaryFile", BINARY_FILE_SCHEMA, **FOLDER_OPTIONS
    )
    return _relativize_paths(folder, files)


def _relativize_paths(folder: str, files: DataFrame) -> DataFrame:
    prefix = filesystem.qualify_path(files.sparkSession, folder) + "/"
    # Take the path from file metadata so that filters on it prune files without opening them.
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return files.select(
        substr(file_path, lit(len(prefix) + 1)).alias("path"), "content"
    )


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Return the same ``path, digest`` as ``DecodedFiles.digests``, without decoding the files."""
    return files.select("path", sha2("content", 256).alias("digest"))


class DecodedFiles:
    """Reads and decodes each file once, staging the result for reuse by downstream plans.

    ``unreadable`` has ``path, reason`` for each corrupt file. Corrupt files produce no sheets or
    cells, even if partially readable. ``digests`` has ``path, digest`` for every file.

    If ``sheet_names`` is given, only those sheets produce rows, and filtering on one of them
    prunes the others. All remaining sheets appear only in the extents, as ``OTHER_SHEETS``.
    """

    def __init__(self, files: DataFrame, sheet_names: Sequence[str] = ()):
        schema = from_arrow_schema(opendocument.RUNS_SCHEMA)
        files = repartition_small_scan(files.select("path", "content"), "path")
        records = _stage_records(
            files.mapInArrow(opendocument.decode_batches, schema), sheet_names
        )
        statuses = records.where("sheet IS NULL")
        self.digests = statuses.select("path", "digest")
        self.unreadable = statuses.where("error IS NOT NULL").selectExpr(
            "path", "error AS reason"
        )
        runs = records.where("sheet IS NOT NULL").drop("digest", "error")
        self._extents = stage(
            runs.groupBy(*SHEET_KEYS)
            .agg(
                expr("max(last_row) AS last_row"),
                expr("max(array_max(last_cols)) AS last_column"),
            )
            .join(self.unreadable, "path", "left_anti")
        )
        self._runs = (
            runs.where(col("sheet").isin(*sheet_names)) if sheet_names else runs
        )
        max_cells = self._extents.agg(
            expr("max(bigint(last_row) * last_column)")
        ).first()[0]
        if (max_cells or 0) > CELLS_PER_TASK:
            # Repartition each sheet name separately, so reading other sheets skips a large one.
            predicates = [col("sheet") == name for name in sheet_names] or [lit(True)]
            repartitioned = [
                _split_and_repartition_runs(
                    runs.where(pred), self._extents.where(pred)
                ).where(pred)
                for pred in predicates
            ]
            self._runs = reduce(DataFrame.union, repartitioned)

    def sheets(self) -> Sheets:
        """Return sheet rows in the loaders' format, without first exploding them into cells."""

        def expand_runs_sql(field: str) -> str:
            run_length = "last_cols[run] - nvl(get(last_cols, run - 1), 0)"
            expanded = f"flatten(transform({field}, (item, run) -> array_repeat(item, {run_length})))"
            return f"if(array_max(last_cols) > size(last_cols), {expanded}, {field}) AS {field}"

        col_nos_sql = "nvl(sequence(1, array_max(last_cols)), array()) AS col_nos"
        expanded_runs = self._runs.selectExpr(
            *SHEET_KEYS,
            "first_row",
            "last_row",
            col_nos_sql,
            expand_runs_sql("kinds"),
            expand_runs_sql("values"),
        )
        rows = expanded_runs.selectExpr(
            *SHEET_KEYS,
            "explode(sequence(first_row, last_row)) AS row_no",
            "map_from_arrays(col_nos, values) AS values",
            "filter(col_nos, (col_no, index) -> kinds[index] = 'date') AS date_columns",
        )
        return Sheets(rows, self._extents)

    def cells(self) -> DataFrame:
        """Return all cells, including empty ones, up to each sheet's last used row and column."""
        chunk_end = f"int(least(bigint(band) + {CELLS_PER_CHUNK - 1}, last_col))"
        return (
            join_skewed(self._runs, self._extents.drop("last_row"), SHEET_KEYS)
            .selectExpr(
                "*",
                "posexplode(concat(last_cols, array(last_column))) AS (run, last_col)",
            )
            .withColumn("before", expr("nvl(get(last_cols, run - 1), 0)"))
            .where("before < last_col")
            .selectExpr(
                "*",
                f"explode(sequence(before + 1, last_col, {CELLS_PER_CHUNK})) AS band",
            )
            .selectExpr("*", f"explode(sequence(band, {chunk_end})) AS col_no")
            .selectExpr(
                *SHEET_KEYS,
                "explode(sequence(first_row, last_row)) AS row_no",
                "col_no",
                "coalesce(get(kinds, run), 'empty') AS kind",
                "get(values, run) AS value",
            )
        )


def _stage_records(records: DataFrame, sheet_names: Sequence[str]) -> DataFrame:
    """Stage the records, partitioned by sheet if ``sheet_names`` is given.

    Each requested sheet gets a partition, plus one for other sheets and one for file statuses.
    """
    if not sheet_names:
        return stage(records)
    sheet = when(~col("sheet").isin(*sheet_names), OTHER_SHEETS).otherwise(col("sheet"))
    return stage_partitioned(
        records.withColumn("sheet", sheet), "sheet", folders=len(sheet_names) + 2
    )


def _split_and_repartition_runs(runs: DataFrame, extents: DataFrame) -> DataFrame:
    """Split the runs of large sheets into row chunks and repartition them before expansion.

    With run-length encoding, a few bytes can expand to millions of identical rows.
    """
    sizes = extents.selectExpr(
        *SHEET_KEYS, "last_column", "double(last_row) * last_column AS area"
    )
    is_large = col("area") > CELLS_PER_TASK
    large_sheet_cells = sizes.where(is_large).agg(F.sum("area")).first()[0]
    if not large_sheet_cells:
        return runs
    cores = runs.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        cores + int(large_sheet_cells // CELLS_PER_TASK), cores * MAX_TASKS_PER_CORE
    )
    rows_per_chunk = expr(f"int(greatest({CELLS_PER_CHUNK} DIV last_column, 1))")
    chunk_end = col("first_row") + least(
        expr("last_row - first_row"), rows_per_chunk - 1
    )
    runs_with_size = join_skewed(runs, sizes, SHEET_KEYS)
    chunks = (
        runs_with_size.where(is_large)
        .withColumn(
            "first_row", explode(sequence("first_row", "last_row", rows_per_chunk))
        )
        .withColumn("last_row", chunk_end)
        .repartition(num_tasks, *SHEET_KEYS, "first_row")
    )
    # A checkpoint preserves the partition count; Parquet files this small are coalesced on read.
    return checkpoint(
        runs_with_size.where(~is_large).unionByName(chunks).select(*runs.columns)
    )
