"""Append-only ledger of processed releases, with one row per release ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbwatt.sources.tables import read_optional_table
from kerbwatt.sources.warehouse import Warehouse

LEDGER = "processed_files"


class Ledger:
    """A warehouse's ledger of processed releases, seeded from ``history`` if it does not exist."""

    def __init__(self, warehouse: Warehouse, history: DataFrame):
        self._warehouse = warehouse
        self._history = history
        if not warehouse.has(LEDGER):
            self._insert_absent(history)

    def read(self) -> DataFrame:
        """Read the current ledger from the warehouse."""
        return read_optional_table(self._warehouse.spark, self._warehouse.root, LEDGER)

    def record(self, releases: DataFrame) -> None:
        """Insert each ``release_id`` not already in the ledger, with the current UTC timestamp."""
        now = expr("convert_timezone('UTC', localtimestamp())")
        release_ids = releases.selectExpr("release_id AS filename").dropna().distinct()
        self._insert_absent(release_ids.withColumn("processed_at", now))

    def compared_with_history(self) -> DataFrame:
        """Return the stored IDs with an ``is_new`` flag and the processing time of known IDs."""
        known_ids = self._history.selectExpr("filename", "true AS known")
        return (
            self.read()
            .join(known_ids, "filename", "left")
            .selectExpr(
                "filename",
                "known IS NULL AS is_new",
                "CASE WHEN known THEN processed_at END AS earlier_processed_at",
            )
        )

    def _insert_absent(self, entries: DataFrame) -> None:
        self._warehouse.append(
            LEDGER, entries.join(self.read(), "filename", "left_anti")
        )
