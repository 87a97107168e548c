"""Expected outputs of end-to-end pipeline runs, computed without Spark."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbwatt.plans.loading.facts import FACT_TABLES
from kerbwatt.sources.tables import table_path
from tests import brute_force
from tests.support import arrow_table, run_reference_sql, collect_rows, write_tables

MODELS = ("region_closure", "filtered_hierarchy", "chargers_atomic", "evs_atomic")


def loaded_workbooks(
    files: list[tuple], tmp_dir: Path
) -> tuple[dict[str, str], dict[str, pa.Table]]:
    """Return the status of each ``(path, content)`` file and the fact tables of the loaded files."""
    cells_by_path = {path: brute_force.cells(path, content) for path, content in files}
    decoded_dir = write_tables(
        tmp_dir / "decoded", sheet_cells=sum(cells_by_path.values(), [])
    )
    validation_rows = collect_rows(run_reference_sql("validate_workbooks", decoded_dir))
    statuses = {
        path: "loaded" if cells else "unreadable"
        for path, cells in cells_by_path.items()
    }
    statuses |= {
        path: "rejected" for path, _, status, _, _ in validation_rows if status != "ok"
    }
    valid_cells = [
        cell
        for path, cells in cells_by_path.items()
        if statuses[path] == "loaded"
        for cell in cells
    ]
    accepted_dir = write_tables(tmp_dir / "accepted", sheet_cells=valid_cells)
    return statuses, {
        name: run_reference_sql(f"load_{name}", accepted_dir) for name in FACT_TABLES
    }


def build_expected_models(
    facts: dict[str, pa.Table], lookup: list[tuple], tmp_dir: Path
) -> dict[str, pa.Table]:
    """Return the region lookup and the four models derived from it and the loaded fact tables."""
    source_dir = write_tables(tmp_dir / "sources", region_lookup=lookup)
    chargers = facts["chargers"].drop_columns(["path", "other_chargers"])
    pq.write_table(chargers, table_path(source_dir, "charger_counts"))
    pq.write_table(
        facts["ev_registrations"].drop_columns("path"),
        table_path(source_dir, "vehicle_counts"),
    )
    models = {name: run_reference_sql(name, source_dir) for name in MODELS}
    return {"region_lookup": arrow_table("region_lookup", lookup), **models}
