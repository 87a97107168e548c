"""Build all six fact tables from spreadsheet files for the refresh and streaming jobs."""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame

from kerbwatt import __version__
from kerbwatt.operators.sheets import ValidatedSheets
from kerbwatt.plans.loading import facts, layouts
from kerbwatt.sources.workbook_files import DecodedFiles

QUARANTINE_TABLE = "workbooks_quarantine"
QUARANTINE_SCHEMA = "path string, status string, sheet string, reason string"


def compute_rules_digest() -> str:
    """Hash the package version, the ``layouts`` and ``facts`` source code, and the corrections."""
    rules = [__version__, *map(inspect.getsource, (layouts, facts)), facts.CORRECTIONS]
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


class ValidatedWorkbooks:
    """Decoded and validated workbooks. Any invalid sheet excludes its workbook from all facts."""

    def __init__(self, files: DataFrame):
        decoded = DecodedFiles(files, [layout.sheet for layout in layouts.LAYOUTS])
        self.digests = decoded.digests
        self._unreadable = decoded.unreadable
        self._checked = ValidatedSheets(decoded.sheets(), layouts.LAYOUTS)

    def facts(self, table: str) -> DataFrame:
        """Build the given fact table from the accepted workbooks."""
        return facts.FACT_TABLES[table].build(self._checked)

    def accepted(self) -> DataFrame:
        """Return the ``path`` of each accepted workbook."""
        return self._checked.report.filter("accepted").select("path").distinct()

    def quarantine(self) -> DataFrame:
        """Return errors for ``unreadable`` files and invalid sheets in ``rejected`` workbooks."""
        unreadable = self._unreadable.selectExpr(
            "path", "'unreadable'", "NULL", "reason"
        )
        errors = self._checked.faults()
        rejected = errors.selectExpr("path", "'rejected' AS status", "sheet", "reason")
        return rejected.union(unreadable)
