"""Streaming jobs over the page fetch log. There is no watermark, as late fetches always count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exists,
    explode,
    expr,
    min_by,
    to_date,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from kerbwatt.functions.links import first_containing, extract_hrefs, release_id
from kerbwatt.plans.loading.layouts import CHARGER_WORKBOOK, is_workbook
from kerbwatt.registry import job
from kerbwatt.runtime import stage
from kerbwatt.sources.batches import BatchTable, KeyedTable
from kerbwatt.sources.ledger import LEDGER
from kerbwatt.sources.tables import read_optional_table
from kerbwatt.sources.warehouse import Warehouse
from kerbwatt.streaming.runner import process_available_files, start_stream


class NewReleases:
    """Maintains one row per unprocessed charger release, with the earliest fetch linking to it."""

    NAME = "new_releases"
    SCHEMA = (
        "release_id string, first_seen_at timestamp_ntz, url string, page_id bigint"
    )

    def __init__(self, warehouse: Warehouse, ledger: DataFrame):
        self._warehouse = warehouse
        self._ledger = ledger
        self.table = KeyedTable(warehouse, self.NAME, self.SCHEMA, ["release_id"])

    def start(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over page fetches."""
        link = first_containing(extract_hrefs("html"), CHARGER_WORKBOOK)
        # explode() blocks predicate pushdown, so the HTML is parsed once instead of per filter.
        with_release = fetches.withColumn(
            "release_id", explode(array(release_id(link)))
        )
        earliest_fetches = (
            with_release.filter("release_id IS NOT NULL")
            .groupBy("release_id")
            .agg(
                expr("min(struct(fetched_at AS first_seen_at, page_id, url)) AS fetch")
            )
            .select("release_id", "fetch.*")
        )
        return start_stream(
            earliest_fetches, self._store, self._warehouse, self.NAME, trigger_interval
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        # Stage first so the aggregation fully runs and commits state, even if the join skips rows.
        staged = stage(updates)
        unprocessed = staged.join(
            self._ledger, expr("release_id = filename"), "left_anti"
        )
        self.table.merge(batch_id, unprocessed)


class WeeklyPolls:
    """Maintains weekly polling counts. Each micro-batch recomputes only the weeks it affects."""

    NAME = "weekly_polls"
    SCHEMA = "week_start date, fetches bigint, pages bigint, failed bigint, without_link bigint"
    OUTCOMES = "week_start date, url string, fetched_at timestamp_ntz, page_id bigint, has_link boolean"

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._outcomes = BatchTable(warehouse, "fetch_outcomes", self.OUTCOMES)
        self.table = KeyedTable(warehouse, self.NAME, self.SCHEMA, ["week_start"])

    def start(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over page fetches. ``has_link`` is null for failed fetches."""
        outcomes = fetches.select(
            trunc(to_date("fetched_at"), "week").alias("week_start"),
            "url",
            "fetched_at",
            "page_id",
            exists(extract_hrefs("html"), is_workbook).alias("has_link"),
        )
        return start_stream(
            outcomes, self._store, self._warehouse, self.NAME, trigger_interval
        )

    def _store(self, outcomes: DataFrame, batch_id: int) -> None:
        self._outcomes.add(batch_id, outcomes)
        batch_outcomes = self._outcomes.read_batches([batch_id])
        affected_weeks = batch_outcomes.agg(collect_set("week_start")).first()[0]
        counts = (
            self._outcomes.read()
            .filter(col("week_start").isin(affected_weeks))
            .groupBy("week_start", "url", "fetched_at")
            .agg(min_by("has_link", "page_id").alias("has_link"))
            .groupBy("week_start")
            .agg(
                expr("count(*) AS fetches"),
                expr("count(DISTINCT url) AS pages"),
                expr("count_if(has_link IS NULL) AS failed"),
                expr("count_if(NOT has_link) AS without_link"),
            )
        )
        self.table.merge(batch_id, counts)


@job
def stream_new_releases(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream page fetches and report each unprocessed charger release once."""
    warehouse = Warehouse(spark, target)
    releases = NewReleases(warehouse, read_optional_table(spark, data_dir, LEDGER))
    process_available_files(releases.start, spark, data_dir, "landing_pages")
    return releases.table.read()


@job
def stream_weekly_polls(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream page fetches and count, per week, those that failed or had no workbook link."""
    polls = WeeklyPolls(Warehouse(spark, target))
    process_available_files(polls.start, spark, data_dir, "landing_pages")
    return polls.table.read()
