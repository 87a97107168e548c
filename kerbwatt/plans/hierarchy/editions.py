"""Migrate the stored region lookup to a new edition after boundary changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from kerbwatt.operators.closure import PAIR_COLUMNS, closure_changes, transitive_closure
from kerbwatt.plans.dashboard.figures import REGION_QUARTER
from kerbwatt.plans.dashboard.totals import roll_up_chargers
from kerbwatt.registry import job
from kerbwatt.runtime import run_concurrently
from kerbwatt.sources.batches import BatchTable, KeyedTable
from kerbwatt.sources.lookup_files import parse_lookup, read_lookup_files
from kerbwatt.sources.tables import empty_dataframe, read_table
from kerbwatt.sources.warehouse import Warehouse


def diff_lookup_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """List the region codes that were ``added``, ``abolished``, ``renamed`` or ``moved``."""
    editions = old.withColumn("old", lit(True)).unionByName(
        new.withColumn("old", lit(False))
    )
    codes = (
        editions.filter("region_ons IS NOT NULL")
        .groupBy("region_ons")
        .agg(
            expr("any(old) AS in_old"),
            expr("any(NOT old) AS in_new"),
            expr("sort_array(collect_set(if(old, region_name, NULL))) AS old_names"),
            expr("sort_array(collect_set(if(old, NULL, region_name))) AS new_names"),
            expr("sort_array(collect_set(if(old, parent_ons, NULL))) AS old_parents"),
            expr("sort_array(collect_set(if(old, NULL, parent_ons))) AS new_parents"),
        )
    )
    name_change = expr(
        "CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'abolished'"
        " WHEN old_names <> new_names THEN 'renamed' END"
    )
    parent_change = expr(
        "CASE WHEN in_old AND in_new AND old_parents <> new_parents THEN 'moved' END"
    )
    candidates = array(
        _change_struct(name_change, "names"), _change_struct(parent_change, "parents")
    )
    return codes.select("region_ons", inline(candidates)).filter("change IS NOT NULL")


def _change_struct(change: Column, column_suffix: str) -> Column:
    def concat_values(edition: str) -> Column:
        column = f"{edition}_{column_suffix}"
        return when(size(column) > 0, array_join(column, "|")).alias(f"{edition}_value")

    return struct(change.alias("change"), concat_values("old"), concat_values("new"))


def diff_charger_totals(
    chargers: DataFrame, old_closure: DataFrame, new_closure: DataFrame
) -> DataFrame:
    """List the charger totals that differ between two hierarchies. A missing total is null."""
    old_totals, new_totals = (
        roll_up_chargers(chargers, closure).selectExpr(
            *REGION_QUARTER, f"all_chargers AS {name}"
        )
        for name, closure in (
            ("old_chargers", old_closure),
            ("new_chargers", new_closure),
        )
    )
    return (
        old_totals.join(new_totals, REGION_QUARTER, "full")
        .filter("NOT old_chargers <=> new_chargers")
        .withColumn("difference", expr("nvl(new_chargers, 0) - nvl(old_chargers, 0)"))
    )


class StoredClosure:
    """A closure table maintained incrementally with inserts and deletes for each lookup edition."""

    PAIRS = "ancestor_ons string, descendant_ons string"

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(
            warehouse, "maintained_closure", self.PAIRS, PAIR_COLUMNS
        )
        self._editions = BatchTable(
            warehouse, "lookup_editions", "region_ons string, parent_ons string"
        )

    def follow(self, lookup: DataFrame) -> DataFrame:
        """Sync the table with ``lookup`` and return the inserted and deleted pairs."""
        for pending_edition in self._editions.batches()[self.table.next_batch() :]:
            self._apply(pending_edition)
        edition = self.table.next_batch()
        self._editions.add(edition, lookup)
        self._apply(edition)
        changes = self.table.changes(edition)
        return changes.selectExpr(
            *PAIR_COLUMNS, "if(deleted, 'deleted', 'inserted') AS change"
        )

    def _apply(self, edition: int) -> None:
        new_lookup = self._editions.read_batches([edition])
        if edition == 0:
            self.table.merge(edition, transitive_closure(new_lookup).dropna())
            return
        old_lookup = self._editions.read_batches([edition - 1])
        changes = closure_changes(self.table.read(), old_lookup, new_lookup)
        self.table.merge(edition, changes, delete_where=expr("change = 'deleted'"))


def _editions(
    spark: SparkSession, data_dir: str, lookup_dir: str | None
) -> list[DataFrame]:
    """Return the stored and new lookups, or the stored lookup twice if there are no files."""
    old_lookup = read_table(spark, data_dir, "region_lookup")
    files = read_lookup_files(spark, data_dir, lookup_dir)
    return [old_lookup, old_lookup if files.isEmpty() else parse_lookup(files)]


@job
def lookup_changes(
    spark: SparkSession, data_dir: str, lookup_dir: str | None = None
) -> DataFrame:
    """Compare the stored region lookup with its new edition before replacing it."""
    return diff_lookup_editions(*_editions(spark, data_dir, lookup_dir))


@job
def boundary_change_impact(
    spark: SparkSession, data_dir: str, lookup_dir: str | None = None
) -> DataFrame:
    """Report which dashboard charger totals would change under the new lookup edition."""
    tasks = [
        partial(transitive_closure, df) for df in _editions(spark, data_dir, lookup_dir)
    ]
    chargers = read_table(spark, data_dir, "charger_counts")
    return diff_charger_totals(chargers, *run_concurrently(spark, *tasks))


@job
def closure_update(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Apply the new lookup edition to the stored closure and return inserted and deleted pairs.

    If there are no lookup files, an existing closure is left unchanged.
    """
    stored_closure = StoredClosure(Warehouse(spark, target))
    if stored_closure.table.next_batch() == 0:
        stored_closure.follow(read_table(spark, data_dir, "region_lookup"))
    files = read_lookup_files(spark, data_dir, lookup_dir)
    if files.isEmpty():
        return empty_dataframe(spark, f"{StoredClosure.PAIRS}, change string")
    return stored_closure.follow(parse_lookup(files))
