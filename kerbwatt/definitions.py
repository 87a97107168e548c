"""The results of the jobs, stated a second time in plain SQL for DuckDB.

Each ``.sql`` file lies beside the code that it describes and is named for what it computes. The
tests run both and compare them. A file may read the input tables and, if its first line lists them
as ``-- uses: a, b``, the results of other files.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PREFIX = "-- uses: "


def has_definition(name: str) -> bool:
    """Tell whether a result is stated in SQL."""
    return name in _SQL_FILES


def build_query(name: str) -> str:
    """Give one self-contained query for a result, with all that it uses as named subqueries."""
    texts = {
        other: path.read_text(encoding="utf-8") for other, path in _SQL_FILES.items()
    }
    uses, waiting = {}, [name]
    while waiting:
        current = waiting.pop()
        heading = texts[current].splitlines()[0]
        uses[current] = (
            heading.removeprefix(_USES_PREFIX).split(", ")
            if heading.startswith(_USES_PREFIX)
            else []
        )
        waiting += uses[current]
    steps = [
        f"{step} AS (\n{texts[step]})"
        for step in TopologicalSorter(uses).static_order()
    ]
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {name}"
