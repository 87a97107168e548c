"""Ingest downloaded workbooks into the archive, which is the source of the release history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_dt_interval,
    regexp_extract,
    split,
    struct,
    when,
)

from kerbwatt.functions.links import extract_hrefs, strip_query
from kerbwatt.operators.joins import join_skewed, filter_by_keys
from kerbwatt.registry import job
from kerbwatt.runtime import run_concurrently, stage
from kerbwatt.sources.tables import (
    SCHEMAS,
    SourceError,
    read_optional_table,
    read_table,
)
from kerbwatt.sources.warehouse import Warehouse
from kerbwatt.sources.workbook_files import DecodedFiles

ARCHIVE = "sheet_cells"
CATALOGUE = "workbooks"
QUARANTINE = "archive_quarantine"
# A workbook's publication date and time are in these columns of the cover sheet's first row.
COVER_SHEET = "Cover"
DATE_COLUMN = 2
TIME_COLUMN = 3
UNLINKED_REASON = "no fetched page links to it"


def find_first_linking_pages(fetches: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the ``url`` of the earliest fetched page with a link ending in each ``path``, if any.

    Each distinct link is exploded into its path suffixes so that it can be matched by equi-join.
    """
    fetch = struct("fetched_at", "page_id", "url").alias("fetch")
    suffixes = "transform(parts, (part, at) -> array_join(slice(parts, at + 1, size(parts)), '/'))"
    return (
        fetches.select(fetch, explode(extract_hrefs("html")).alias("href"))
        .groupBy(strip_query("href").alias("link"))
        .agg(F.min("fetch").alias("fetch"))
        .withColumn("parts", split("link", "/"))
        .select("fetch", expr(f"explode(slice({suffixes}, 2, size(parts))) AS path"))
        .join(paths, "path", "left_semi")
        .groupBy("path")
        .agg(F.min("fetch")["url"].alias("url"))
    )


def extract_publication_times(cells: DataFrame) -> DataFrame:
    """Extract a nullable ``published_at`` timestamp from the cover sheet of each ``path``."""

    def get_cell_value(col_no: int, kind: str) -> Column:
        return F.max(
            when((col("col_no") == col_no) & (col("kind") == kind), col("value"))
        )

    def parse_time_part(unit: str, data_type: str) -> Column:
        pattern = rf"\APT(?:.*[HM])?([0-9]{{1,6}}(?:\.[0-9]+)?){unit}"
        extracted = regexp_extract(get_cell_value(TIME_COLUMN, "time"), pattern, 1)
        return coalesce(extracted.try_cast(data_type), lit(0))

    publication_date = get_cell_value(DATE_COLUMN, "date").try_cast("timestamp_ntz")
    time_of_day = make_dt_interval(
        lit(0),
        parse_time_part("H", "int"),
        parse_time_part("M", "int"),
        parse_time_part("S", "decimal(18, 6)"),
    )
    cover_cells = cells.filter((col("sheet") == COVER_SHEET) & (col("row_no") == 1))
    return cover_cells.groupBy("path").agg(
        (publication_date + time_of_day).alias("published_at")
    )


def archive_workbooks(
    warehouse: Warehouse, files: DataFrame, paths: DataFrame, fetches: DataFrame
) -> None:
    """Append the files listed in ``paths`` to the archive and then to its catalogue.

    Files that are unreadable or not linked from any fetched page are quarantined instead. Only
    missing paths are appended to each table, so a rerun recovers from a failure between the writes.
    """
    archive, catalogue = (
        warehouse.read(name, SCHEMAS[name]) for name in (ARCHIVE, CATALOGUE)
    )
    pending = stage(paths.join(catalogue, "path", "left_anti"))
    decoded, pages = run_concurrently(
        warehouse.spark,
        lambda: DecodedFiles(filter_by_keys(files, pending, "path")),
        lambda: stage(find_first_linking_pages(fetches, pending)),
    )
    candidates = pending.join(decoded.unreadable, "path", "left").join(
        pages, "path", "left"
    )
    is_valid = expr("reason IS NULL AND url IS NOT NULL")
    status = expr("nvl2(reason, 'unreadable', 'unlinked') AS status")
    invalid = (
        candidates.filter(~is_valid)
        .select("path", status, "reason")
        .fillna(UNLINKED_REASON, "reason")
    )
    warehouse.replace(QUARANTINE, invalid)

    valid = stage(candidates.filter(is_valid).select("path", "url"))
    unarchived = valid.join(
        filter_by_keys(archive, valid, "path").select("path").distinct(), "path", "anti"
    )
    warehouse.append(
        ARCHIVE, join_skewed(decoded.cells(), unarchived, ["path"], "left_semi")
    )
    entries = (
        valid.join(files.select("path", "landed_at"), "path")
        .join(extract_publication_times(decoded.cells()), "path", "left")
        .selectExpr(
            "path", "url", "nvl(published_at, landed_at) AS published_at", "landed_at"
        )
    )
    warehouse.append(CATALOGUE, entries)


@job
def archive_landed_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add downloaded workbooks to the archive and its catalogue, and return each file's status.

    The target's ``sheet_cells`` and ``workbooks`` tables are seeded from ``data_dir`` and are
    append-only. A file is ``known`` if the tables in ``data_dir`` already contain it, and otherwise
    ``unreadable``, ``unlinked`` or ``archived``. The job is idempotent.
    """
    warehouse = Warehouse(spark, target)
    if warehouse.is_at(data_dir):
        raise SourceError(
            "The data folder's tables say what is known; choose another target"
        )
    seed_tables = {
        name: read_optional_table(spark, data_dir, name)
        for name in (ARCHIVE, CATALOGUE)
    }
    for name, df in seed_tables.items():
        if not warehouse.holds(name):
            warehouse.replace(name, df)

    files = read_table(spark, data_dir, "ods_files")
    known_paths = (
        seed_tables[ARCHIVE]
        .select("path")
        .union(seed_tables[CATALOGUE].select("path"))
        .distinct()
    )
    new_paths = stage(files.select("path").join(known_paths, "path", "left_anti"))
    archive_workbooks(
        warehouse, files, new_paths, read_table(spark, data_dir, "landing_pages")
    )

    cell_counts = (
        filter_by_keys(warehouse.read(ARCHIVE), files, "path").groupBy("path").count()
    )
    return (
        files.select("path")
        .join(new_paths.withColumn("is_new", lit(True)), "path", "left")
        .join(warehouse.read(QUARANTINE), "path", "left")
        .join(warehouse.read(CATALOGUE), "path", "left")
        .join(cell_counts, "path", "left")
        .selectExpr(
            "path",
            "nvl2(is_new, nvl(status, 'archived'), 'known') AS status",
            "url",
            "published_at",
            "nvl(count, 0) AS cells",
        )
    )
