"""Run a job on charger and plug-in vehicle statistics, watch for workbooks, or query the tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbwatt.plans.publishing.relational import rebuild_models
from kerbwatt.plans.releases.refresh import RefreshError
from kerbwatt.registry import all_jobs
from kerbwatt.runtime import short_lived_stages
from kerbwatt.session import build_session
from kerbwatt.sources.database import Database, DatabaseError
from kerbwatt.sources.ledger import LEDGER
from kerbwatt.sources.tables import SourceError, read_optional_table
from kerbwatt.sources.warehouse import Warehouse
from kerbwatt.sources.workbook_files import read_workbook_stream
from kerbwatt.streaming.workbooks import WorkbookIngest
from kerbwatt.views import create_views

log = logging.getLogger("kerbwatt")

OUTPUT_HELP = "new folder for the result (default: print its start)"
FOLDER_OPTIONS = {
    "target": "folder to store tables in (default: a new scratch folder)",
    "workbook_dir": "folder of <release id>/<name>.ods files (default: the table ods_files)",
    "lookup_dir": "folder of CSV files of the region lookup (default: the table lookup_files)",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code for the calling scheduler."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except (RefreshError, DatabaseError, SourceError):
        log.exception("The job failed")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbwatt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "data_dir", help="folder of input tables, or a refreshed warehouse"
        )
        job_parser.add_argument("--output", help=OUTPUT_HELP)
        for option, help_text in FOLDER_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                job_parser.add_argument(f"--{option.replace('_', '-')}", help=help_text)
        job_parser.set_defaults(command=_run_job, job=job)

    watch_parser = subparsers.add_parser(
        "watch", help="Load each workbook that lands in a folder, once."
    )
    watch_parser.add_argument(
        "workbook_dir", help="folder in which <release id>/<name>.ods files land"
    )
    watch_parser.add_argument(
        "target", help="folder to keep the tables and the stream's progress in"
    )
    watch_parser.add_argument(
        "--history", help="folder with a ledger of releases to skip"
    )
    watch_parser.add_argument(
        "--every", help="keep looking at this interval, such as '1 hour'"
    )
    watch_parser.set_defaults(command=_watch)

    models_parser = subparsers.add_parser(
        "models", help="Rebuild the models inside the DB_* database."
    )
    models_parser.add_argument("--output", help=OUTPUT_HELP)
    models_parser.set_defaults(command=_rebuild_models)

    sql_parser = subparsers.add_parser(
        "sql", help="Run a SQL query over the tables of a warehouse."
    )
    sql_parser.add_argument("warehouse", help="folder that jobs have stored tables in")
    sql_parser.add_argument(
        "query", help="a Spark SQL query that calls the tables by their names"
    )
    sql_parser.add_argument("--output", help=OUTPUT_HELP)
    sql_parser.set_defaults(command=_run_query)
    return parser


def _run_job(options: argparse.Namespace) -> None:
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in FOLDER_OPTIONS
    }
    if "database" in inspect.signature(options.job).parameters:
        job_kwargs["database"] = Database.from_environment()
    spark = build_session()
    with short_lived_stages(spark):
        _write_or_show(
            options.job(spark, options.data_dir, **job_kwargs), options.output
        )


def _rebuild_models(options: argparse.Namespace) -> None:
    database = Database.from_environment()
    if database is None:
        raise DatabaseError(
            "Name a database with DB_URL, or with DB_HOST, DB_USER and DB_PASSWORD"
        )
    spark = build_session()
    with short_lived_stages(spark):
        _write_or_show(rebuild_models(spark, database), options.output)


def _run_query(options: argparse.Namespace) -> None:
    spark = build_session()
    log.info("Tables: %s", ", ".join(create_views(Warehouse(spark, options.warehouse))))
    _write_or_show(spark.sql(options.query), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _watch(options: argparse.Namespace) -> None:
    spark = build_session()
    history = read_optional_table(
        spark, options.history or options.workbook_dir, LEDGER
    )
    ingest = WorkbookIngest(Warehouse(spark, options.target), history)
    workbook_stream = read_workbook_stream(spark, options.workbook_dir)
    ingest.start(workbook_stream, options.every).awaitTermination()
    ingest.report().show(truncate=False)
