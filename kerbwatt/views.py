"""Expose the current rows of every warehouse table as temporary views for ``spark.sql``."""

from __future__ import annotations

from kerbwatt.sources import filesystem
from kerbwatt.sources.batches import SNAPSHOTS, read_batched
from kerbwatt.sources.warehouse import Warehouse
from kerbwatt.streaming.figures import AtomicChargerTable


def create_views(warehouse: Warehouse) -> list[str]:
    """Register a temp view for each overwritten, merged or streamed table and return the names.

    Incomplete tables are skipped, as are the internal logs and snapshots that back another table.
    """
    tables = {}
    for name in warehouse.names():
        if name in (AtomicChargerTable.ADDED, AtomicChargerTable.WITHDRAWN):
            tables[AtomicChargerTable.NAME] = AtomicChargerTable(warehouse).read()
        elif filesystem.is_file(warehouse.spark, warehouse.path(name)) or warehouse.has(
            name
        ):
            tables[name] = warehouse.read(name)
        elif (
            not name.endswith(SNAPSHOTS)
            and (df := read_batched(warehouse, name)) is not None
        ):
            tables[name] = df
    for name, df in tables.items():
        df.createOrReplaceTempView(f"`{name}`")
    return sorted(tables)
