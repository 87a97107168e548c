"""Streaming jobs over landed workbook files and their release notifications."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kerbwatt.functions.links import release_id
from kerbwatt.operators.joins import filter_by_keys
from kerbwatt.plans.history.current import CurrentReleases
from kerbwatt.plans.loading.facts import FACT_TABLES, build_fact_table
from kerbwatt.plans.loading.intake import QUARANTINE_SCHEMA, ValidatedWorkbooks
from kerbwatt.plans.loading.layouts import CHARGER_WORKBOOK, is_workbook
from kerbwatt.plans.releases.discovery import get_charger_release_ids
from kerbwatt.registry import job
from kerbwatt.runtime import run_concurrently, stage
from kerbwatt.sources.batches import BatchTable
from kerbwatt.sources.ledger import LEDGER, Ledger
from kerbwatt.sources.tables import read_optional_table, read_table
from kerbwatt.sources.warehouse import Warehouse
from kerbwatt.streaming.runner import process_available_files, start_stream


def deduplicate_files_by_path(files: DataFrame, path_counts: DataFrame) -> DataFrame:
    """Return one file per path in ``path_counts``, sorting contents only where ``count`` > 1."""
    unique_files = filter_by_keys(files, path_counts.filter("count = 1"), "path")
    duplicate_files = filter_by_keys(files, path_counts.filter("count > 1"), "path")
    return unique_files.unionByName(duplicate_files.dropDuplicates(["path"]))


class WorkbookIngest:
    """Ingests each incoming workbook into the six fact tables exactly once.

    Releases in ``history`` are skipped. ``before_recording`` is called with each batch ID after
    the batch's rows are written and just before its releases are recorded in the ledger.
    """

    NAME = "ingested_files"

    def __init__(
        self,
        warehouse: Warehouse,
        history: DataFrame,
        before_recording: Callable[[int], None] | None = None,
    ):
        self._warehouse = warehouse
        self._history = history
        self._before_recording = before_recording
        self._files = BatchTable(warehouse, self.NAME, "path string, status string")
        self.ledger = Ledger(warehouse, history)
        self.quarantine = BatchTable(
            warehouse, "ingested_quarantine", QUARANTINE_SCHEMA
        )
        self.facts = {
            name: BatchTable(warehouse, f"ingested_{name}", table.schema)
            for name, table in FACT_TABLES.items()
        }

    def start(
        self, files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over ``(path, content)`` rows."""
        return start_stream(
            files, self._store, self._warehouse, self.NAME, trigger_interval
        )

    def report(self) -> DataFrame:
        """Return each file's ``status`` and its total row count across the fact tables."""
        paths = reduce(
            DataFrame.union,
            [table.read().select("path") for table in self.facts.values()],
        )
        with_counts = self._files.read().join(
            paths.groupBy("path").count(), "path", "left"
        )
        return with_counts.selectExpr(
            "path", "status", "coalesce(count, 0) AS stored_rows"
        )

    def _store(self, files: DataFrame, batch_id: int) -> None:
        if batch_id not in self._files.batches():
            self._load(files, batch_id)
        if self._before_recording:
            self._before_recording(batch_id)
        loaded_files = self._files.read_batches([batch_id]).filter("status = 'loaded'")
        self.ledger.record(get_charger_release_ids(loaded_files))

    def _load(self, files: DataFrame, batch_id: int) -> None:
        """Load new files, recording their statuses only after all their rows are written."""
        path_counts = files.groupBy("path").count()
        new_paths = stage(
            path_counts.join(self._files.read(before=batch_id), "path", "left_anti")
        )
        is_processed = release_id("path") == col("filename")
        paths_to_load = new_paths.filter(is_workbook(col("path"))).join(
            self._history, is_processed, "left_anti"
        )
        validated = ValidatedWorkbooks(deduplicate_files_by_path(files, paths_to_load))

        def write_facts(name: str) -> None:
            self.facts[name].add(batch_id, validated.facts(name))

        run_concurrently(
            self._warehouse.spark,
            *[partial(write_facts, name) for name in self.facts],
            partial(self.quarantine.add, batch_id, validated.quarantine()),
        )
        results = validated.quarantine().select("path", "status").distinct()
        results = results.union(validated.accepted().selectExpr("path", "'loaded'"))
        statuses = (
            new_paths.select("path")
            .join(results, "path", "left")
            .fillna("skipped", "status")
        )
        self._files.add(batch_id, statuses)


class LatestChargers:
    """Maintains each page's latest charger workbook, loading notified releases from ``cells``."""

    NAME = "latest_chargers"

    def __init__(self, warehouse: Warehouse, cells: DataFrame):
        self._warehouse = warehouse
        self._cells = cells
        self.current = CurrentReleases(warehouse, "chargers")

    def start(
        self, releases: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over release notifications."""
        return start_stream(
            releases, self._store, self._warehouse, self.NAME, trigger_interval
        )

    def _store(self, releases: DataFrame, batch_id: int) -> None:
        charger_releases = releases.filter(col("path").contains(CHARGER_WORKBOOK))
        candidates = stage(self.current.not_outdated(batch_id, charger_releases))
        cells = filter_by_keys(self._cells, candidates, "path")
        self.current.apply(
            batch_id, candidates, stage(build_fact_table(cells, "chargers"))
        )


@job
def stream_ingest_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream landed workbooks into the fact tables and report each file's ingestion status.

    To exercise recovery, a one-time failure is injected into the first batch after its rows are
    written but before the ledger is updated.
    """
    failed_batch_ids: list[int] = []

    def inject_failure_once(batch_id: int) -> None:
        if batch_id == 0 and not failed_batch_ids:
            failed_batch_ids.append(batch_id)
            raise InterruptedError("Stopped on purpose, to rehearse recovery")

    warehouse = Warehouse(spark, target)
    ingest = WorkbookIngest(
        warehouse, read_optional_table(spark, data_dir, LEDGER), inject_failure_once
    )
    try:
        process_available_files(ingest.start, spark, data_dir, "ods_files")
    except StreamingQueryException:
        if not failed_batch_ids:
            raise
        process_available_files(ingest.start, spark, data_dir, "ods_files")
    return ingest.report()


@job
def stream_latest_chargers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream release notifications and keep the chargers from each page's latest valid workbook."""
    warehouse = Warehouse(spark, target)
    latest_chargers = LatestChargers(
        warehouse, read_table(spark, data_dir, "sheet_cells")
    )
    process_available_files(latest_chargers.start, spark, data_dir, "workbooks")
    return latest_chargers.current.table.read()
