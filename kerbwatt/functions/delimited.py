"""Parse CSV text stored in a column.

Spark's CSV reader applies the same column order to every file. These expressions return each
record as an array, so that every file can be parsed using its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

# A quote character opens a quoted section only at the start of a field.
_QUOTED = r'"(?:[^"]++|"")*+"?'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?:\A\uFEFF)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def csv_records(content: Column | str) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    return array_remove(regexp_extract_all(content, lit(_RECORD), 1), "")


def csv_fields(record: Column | str) -> Column:
    """Split a CSV record into fields and unquote them."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"("?)', "$1")
    return when(field.startswith('"'), unquoted).otherwise(field)
