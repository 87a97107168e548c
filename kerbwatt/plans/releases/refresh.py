"""Scheduled refresh that rebuilds the warehouse from fetched pages and downloaded files.

Tables are always fully overwritten, and the ledger is written last. An interrupted run therefore
leaves its releases pending, and the next run repairs any partial output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbwatt.functions.links import release_id
from kerbwatt.operators.closure import transitive_closure
from kerbwatt.operators.fingerprint import fingerprint
from kerbwatt.operators.joins import filter_by_keys
from kerbwatt.plans.hierarchy.models import store_models
from kerbwatt.plans.loading.facts import FACT_TABLES
from kerbwatt.plans.loading.files import store_lookup
from kerbwatt.plans.loading.intake import (
    QUARANTINE_TABLE,
    ValidatedWorkbooks,
    compute_rules_digest,
)
from kerbwatt.plans.loading.layouts import WORKBOOK_MARKERS
from kerbwatt.plans.releases.discovery import (
    get_charger_release_ids,
    get_current_releases,
    filter_unprocessed_releases,
)
from kerbwatt.registry import job
from kerbwatt.runtime import short_lived_stages, run_concurrently, stage
from kerbwatt.sources.database import Database
from kerbwatt.sources.ledger import LEDGER, Ledger
from kerbwatt.sources.lookup_files import read_lookup_files
from kerbwatt.sources.tables import empty_dataframe, read_optional_table, read_table
from kerbwatt.sources.warehouse import SUCCESS_MARKER, Warehouse
from kerbwatt.sources.workbook_files import compute_file_digests, read_workbook_files

log = logging.getLogger(__name__)

LOADED_WORKBOOKS = "loaded_workbooks"
SUMMARY_SCHEMA = "table_name string, row_count bigint, measure_sum double"
MEASURES = ("all_chargers", "chargers", "vehicles")


class RefreshError(RuntimeError):
    """Raised when a refresh step fails; ``step`` holds its name."""

    def __init__(self, step: str):
        super().__init__(
            f"The refresh failed in step '{step}'; run it again to recover"
        )
        self.step = step


class RefreshStopped(Exception):
    """Raised by an ``after_step`` callback to stop a refresh between steps."""


class RefreshInputs(NamedTuple):
    """Input DataFrames for a refresh. The ``initial_*`` fields only seed a new warehouse."""

    fetches: DataFrame
    workbook_files: DataFrame
    lookup_files: DataFrame
    initial_lookup: DataFrame
    initial_ledger: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        workbook_dir: str | None = None,
        lookup_dir: str | None = None,
    ) -> RefreshInputs:
        """Read inputs from the tables in ``data_dir``, or from the file directories if given."""
        return cls(
            read_table(spark, data_dir, "landing_pages"),
            read_workbook_files(spark, data_dir, workbook_dir),
            read_lookup_files(spark, data_dir, lookup_dir),
            read_optional_table(spark, data_dir, "region_lookup"),
            read_optional_table(spark, data_dir, LEDGER),
        )


def refresh(
    inputs: RefreshInputs,
    warehouse: Warehouse,
    database: Database | None = None,
    after_step: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the warehouse if there is a new charger release and return the stored tables by name.

    The result is empty if there are no new releases. If ``database`` is given, the tables are
    published to it before the releases are marked as processed. ``after_step`` is called with the
    name of each completed step.
    """
    with short_lived_stages(warehouse.spark):
        return _run_steps(
            inputs, warehouse, database, partial(_step_context, after_step=after_step)
        )


def _run_steps(
    inputs: RefreshInputs,
    warehouse: Warehouse,
    database: Database | None,
    step: Callable[[str], AbstractContextManager],
) -> dict[str, DataFrame]:
    with step("discover"):
        ledger = Ledger(warehouse, inputs.initial_ledger)
        releases = stage(get_current_releases(inputs.fetches))
        if filter_unprocessed_releases(releases, ledger.read()).isEmpty():
            log.info("No charger release is new")
            return {}
    with step("facts"):
        tables, lookup = run_concurrently(
            warehouse.spark,
            partial(_load_workbooks, warehouse, inputs.workbook_files, releases),
            partial(_load_hierarchy, warehouse, inputs),
        )
    with step("models"):
        closure = transitive_closure(lookup)
        facts = tables["chargers"], tables["ev_registrations"]
        tables |= {
            "region_lookup": lookup,
            **store_models(warehouse, lookup, *facts, closure),
        }
    if database:
        with step("publish"):
            database.replace_all(tables)
    with step("record"):
        ledger.record(get_charger_release_ids(warehouse.read(LOADED_WORKBOOKS)))
    return {**tables, LEDGER: ledger.read()}


@contextmanager
def _step_context(
    name: str, after_step: Callable[[str], None] | None
) -> Iterator[None]:
    log.info("Starting step '%s'", name)
    try:
        yield
    except Exception as error:
        raise RefreshError(name) from error
    if after_step:
        after_step(name)


def _get_current_paths(files: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the file paths that match a current release on both release ID and workbook type."""
    releases = offered.selectExpr("release_id", "source AS marker")
    releases = releases.replace(WORKBOOK_MARKERS, subset="marker")
    join_condition = (release_id("path") == col("release_id")) & expr(
        "contains(path, marker)"
    )
    return files.select("path").join(releases, join_condition, "left_semi")


def _load_workbooks(
    warehouse: Warehouse, landed: DataFrame, offered: DataFrame
) -> dict[str, DataFrame]:
    """Load the current releases' workbooks into the fact tables and return the stored tables.

    Decoding is by far the most expensive part of a refresh. It is skipped if a previous run wrote
    all tables from identical files and rules, e.g. after an interruption or while an invalid
    release remains pending. Files are hashed up front only if their paths match that run's.
    """
    output_tables = [*FACT_TABLES, QUARANTINE_TABLE, LOADED_WORKBOOKS]
    paths = _get_current_paths(landed, offered)
    files = filter_by_keys(landed, paths, "path")

    def build_lineage_marker(df: DataFrame) -> str:
        return f"_FROM_{fingerprint(df)}_BY_{compute_rules_digest()}"

    def all_marked(marker: str) -> bool:
        return all(warehouse.has(name, marker) for name in output_tables)

    lineage = paths, compute_file_digests(files)
    if all_marked(SUCCESS_MARKER) and all(
        all_marked(build_lineage_marker(df)) for df in lineage
    ):
        log.info("The stored fact tables already come from these workbooks")
    else:
        intake = ValidatedWorkbooks(files)
        *markers, _ = run_concurrently(
            warehouse.spark,
            partial(build_lineage_marker, paths),
            partial(build_lineage_marker, intake.digests),
            partial(_replace_facts, warehouse, intake),
        )
        for name, marker in product(output_tables, markers):
            warehouse.mark(name, marker)
    return {
        name: warehouse.read(name, table.schema) for name, table in FACT_TABLES.items()
    }


def _replace_facts(warehouse: Warehouse, intake: ValidatedWorkbooks) -> None:
    # Build the plans sequentially to share one header scan; separate threads would each repeat it.
    facts = {table: intake.facts(table) for table in FACT_TABLES}
    reports = {
        QUARANTINE_TABLE: intake.quarantine(),
        LOADED_WORKBOOKS: intake.accepted(),
    }
    warehouse.replace_all(facts | reports)


def _load_hierarchy(warehouse: Warehouse, inputs: RefreshInputs) -> DataFrame:
    """Write the current region lookup and return the stored table."""
    return store_lookup(warehouse, inputs.lookup_files, inputs.initial_lookup)


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    measure = next((column for column in MEASURES if column in df.columns), "NULL")
    return df.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        f"double(sum({measure})) AS measure_sum",
    )


@job
def full_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    workbook_dir: str | None = None,
    lookup_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Run a full refresh if there is a new charger release and summarise the stored tables."""
    inputs = RefreshInputs.read(spark, data_dir, workbook_dir, lookup_dir)
    tables = refresh(inputs, Warehouse(spark, target), database)
    summaries = [_summarize_table(name, df) for name, df in tables.items()]
    return reduce(DataFrame.union, summaries, empty_dataframe(spark, SUMMARY_SCHEMA))


@job
def refresh_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Test recovery: interrupt a refresh before the models step, restart it, then run it again.

    Returns the ledger, which must contain each loaded release exactly once.
    """

    def stop_after_facts(step: str) -> None:
        if step == "facts":
            raise RefreshStopped

    inputs = RefreshInputs.read(spark, data_dir)
    warehouse = Warehouse(spark, target)
    with suppress(RefreshStopped):
        refresh(inputs, warehouse, after_step=stop_after_facts)
    refresh(inputs, warehouse)
    refresh(inputs, warehouse)
    return Ledger(warehouse, inputs.initial_ledger).compared_with_history()
