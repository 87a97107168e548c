"""Discover releases on the publisher's pages and identify the unprocessed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
)

from kerbwatt.functions.links import (
    file_path,
    first_containing,
    extract_hrefs,
    release_id,
)
from kerbwatt.plans.loading.layouts import (
    CHARGER_WORKBOOK,
    WORKBOOK_MARKERS,
    is_workbook,
)
from kerbwatt.registry import job
from kerbwatt.runtime import checkpoint
from kerbwatt.sources.ledger import LEDGER, Ledger
from kerbwatt.sources.tables import read_optional_table, read_table
from kerbwatt.sources.warehouse import Warehouse


def explode_sources() -> Column:
    """Explode into one row per workbook type, with its ``source`` and file name ``marker``."""
    markers = map_from_arrays(
        lit([*WORKBOOK_MARKERS]), lit([*WORKBOOK_MARKERS.values()])
    )
    return explode(markers).alias("source", "marker")


def extract_page_links(fetches: DataFrame) -> DataFrame:
    """Return ``page_id, position, href`` for every link in every page fetch."""
    links = fetches.select(
        "page_id", posexplode(extract_hrefs("html")).alias("index", "href")
    )
    return links.selectExpr("page_id", "index + 1 AS position", "href")


def get_current_releases(fetches: DataFrame) -> DataFrame:
    """Return the first workbook link for each source in each page's latest fetch.

    ``href`` is null if no link matches. There is no fallback to earlier fetches, which may link to
    a release that has since been withdrawn.
    """
    latest = fetches.groupBy("url").agg(
        expr("max_by(html, struct(fetched_at, page_id)) AS html")
    )
    return (
        latest.select("url", extract_hrefs("html").alias("links"))
        .select("*", explode_sources())
        .select("url", "source", first_containing("links", col("marker")).alias("href"))
        .withColumn("release_id", release_id("href"))
    )


def filter_unprocessed_releases(releases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the charger releases that are not in the ledger."""
    chargers = releases.filter("source = 'chargers' AND release_id IS NOT NULL")
    unprocessed = chargers.join(ledger, expr("release_id = filename"), "left_anti")
    return unprocessed.select("url", "release_id", "href")


def get_charger_release_ids(workbooks: DataFrame) -> DataFrame:
    """Extract ``release_id`` from each charger workbook ``path``; the ledger tracks only these."""
    chargers = workbooks.filter(col("path").contains(CHARGER_WORKBOOK))
    return chargers.select(release_id("path").alias("release_id"))


def extract_workbook_links(fetches: DataFrame) -> DataFrame:
    """Return ``url, fetched_at, href`` for every current or historical workbook link."""
    links = fetches.select(
        "url", "fetched_at", explode(extract_hrefs("html")).alias("href")
    )
    return links.filter(is_workbook(col("href")))


def find_missing_downloads(fetches: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Return linked workbooks whose ``path`` is not in ``downloaded``, with their latest link."""
    return (
        extract_workbook_links(fetches)
        .groupBy(file_path("href").alias("path"))
        .agg(
            expr("max(struct(fetched_at, href)).href AS href"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .filter(is_workbook(col("path")))
        .join(downloaded, "path", "left_anti")
    )


def compute_ingestion_delays(
    workbooks: DataFrame, fetches: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute the days from publication until each workbook was seen, downloaded and processed.

    A delay is null if its step was not recorded, e.g. when no logged fetch links to the release.
    ``log_has_gap`` flags a release that was downloaded before it appeared in any logged fetch, in
    which case ``days_until_seen`` overstates the delay.
    """
    first_seen = (
        extract_workbook_links(fetches)
        .groupBy("url", release_id("href").alias("release_id"))
        .agg(F.min("fetched_at").alias("seen_at"))
    )
    delay_exprs = [
        f"datediff({step}_at, published_at) AS days_until_{step}"
        for step in ("seen", "landed", "processed")
    ]
    gap_expr = "nvl(seen_at > landed_at, false) AS log_has_gap"
    return (
        workbooks.withColumn("release_id", release_id("path"))
        .join(first_seen, ["url", "release_id"], "left")
        .join(ledger, expr("release_id = filename"), "left")
        .selectExpr("path", "url", "published_at", *delay_exprs, gap_expr)
    )


@job
def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the link targets of every fetched page in document order."""
    return extract_page_links(read_table(spark, data_dir, "landing_pages"))


@job
def discover_releases(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find each page's current charger and vehicle workbook.

    Pages that link to neither are written to the ``pages_without_workbook`` table.
    """
    releases = checkpoint(
        get_current_releases(read_table(spark, data_dir, "landing_pages"))
    )
    unmatched_pages = (
        releases.groupBy("url").agg(count("href").alias("found")).filter("found = 0")
    )
    Warehouse(spark, target).replace(
        "pages_without_workbook", unmatched_pages.select("url")
    )
    return releases.filter("href IS NOT NULL")


@job
def pending_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current charger releases that are unprocessed and require a refresh."""
    releases = checkpoint(
        get_current_releases(read_table(spark, data_dir, "landing_pages"))
    )
    return filter_unprocessed_releases(
        releases, read_optional_table(spark, data_dir, LEDGER)
    )


@job
def release_pickup_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each release took to be discovered, downloaded and processed."""
    return compute_ingestion_delays(
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "landing_pages"),
        read_optional_table(spark, data_dir, LEDGER),
    )


@job
def missing_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks that a page has linked to but that were never downloaded."""
    archived, landed = (
        read_table(spark, data_dir, name) for name in ("workbooks", "ods_files")
    )
    downloaded = archived.select("path").union(landed.select("path"))
    return find_missing_downloads(
        read_table(spark, data_dir, "landing_pages"), downloaded
    )


@job
def record_releases(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add the archived charger releases to the ledger and flag the new entries."""
    ledger = Ledger(
        Warehouse(spark, target), read_optional_table(spark, data_dir, LEDGER)
    )
    ledger.record(get_charger_release_ids(read_table(spark, data_dir, "workbooks")))
    return ledger.compared_with_history()
