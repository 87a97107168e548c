"""Unzip and parse OpenDocument spreadsheets into rows, the only step Spark cannot do natively.

This module is pickled by value and runs on executors, so it imports nothing from the package.
The XML is streamed, so a task holds only a few rows in memory regardless of workbook size.
"""

import hashlib
import io
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

OFFICE = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"

SHEET = f"{TABLE}table"
ROW = f"{TABLE}table-row"
CELLS = (f"{TABLE}table-cell", f"{TABLE}covered-table-cell")
ROW_REPEAT = f"{TABLE}number-rows-repeated"
COLUMN_REPEAT = f"{TABLE}number-columns-repeated"
VALUE_TYPE = f"{OFFICE}value-type"
PARAGRAPHS = (f"{TEXT}p", f"{TEXT}h")
SPACING = {f"{TEXT}s": " ", f"{TEXT}tab": "\t", f"{TEXT}line-break": "\n"}
# Maps each OpenDocument value type to its cell kind and the attribute that stores its value.
VALUE_TYPES = {
    "float": ("number", f"{OFFICE}value"),
    "percentage": ("number", f"{OFFICE}value"),
    "currency": ("number", f"{OFFICE}value"),
    "date": ("date", f"{OFFICE}date-value"),
    "time": ("time", f"{OFFICE}time-value"),
    "boolean": ("boolean", f"{OFFICE}boolean-value"),
    "string": ("string", f"{OFFICE}string-value"),
}
# Maximum row or column number that fits in the cell table (int32).
LAST_POSITION = 2**31 - 1
# Errors that zipfile, zlib and the XML parser raise for corrupt, encrypted or unsupported files.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Run-length encoded rows. Cells are encoded the same way; ``last_cols`` holds each run's end column.
RUNS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet": pa.string(),
        "first_row": pa.int32(),
        "last_row": pa.int32(),
        "last_cols": pa.list_(pa.int32()),
        "kinds": pa.list_(pa.string()),
        "values": pa.list_(pa.string()),
        "digest": pa.string(),
        "error": pa.string(),
    }
)
RUNS_PER_BATCH = 4096
CHUNK_BYTES = 32 * 2**10


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``(path, content)`` into run-length encoded rows matching ``RUNS_SCHEMA``.

    Each file ends with a trailer record holding its ``digest``, plus an ``error`` if it is empty or
    could not be fully parsed.
    """
    runs = (
        run
        for batch in batches
        for path, content in zip(batch["path"], batch["content"])
        for run in _iter_workbook_runs(path.as_py(), content.as_py())
    )
    while chunk := list(islice(runs, RUNS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, RUNS_SCHEMA)


def _iter_workbook_runs(path: str, content: bytes) -> Iterator[dict]:
    error = "the workbook has no cells"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
            "content.xml"
        ) as xml:
            for run in _iter_row_runs(xml):
                error = None
                yield {"path": path, **run}
    except CORRUPT_FILE_ERRORS as exc:
        error = f"{type(exc).__name__}: {exc}"
    yield {"path": path, "digest": hashlib.sha256(content).hexdigest(), "error": error}


def _iter_row_runs(xml) -> Iterator[dict]:
    """Yield run-length encoded rows, omitting each sheet's trailing empty rows."""
    rows_read, last_nonempty_row = {}, {}
    for sheet, row in _iter_sheet_rows(xml):
        first = rows_read.get(sheet, 0) + 1
        last = rows_read[sheet] = first + _parse_count(row, ROW_REPEAT) - 1
        cells = _parse_cell_runs(row)
        if not cells["last_cols"]:
            continue
        if last > LAST_POSITION:
            raise ValueError(f"a cell lies in row {last}")
        gap_start = last_nonempty_row.get(sheet, 0) + 1
        if gap_start < first:
            yield {
                "sheet": sheet,
                "first_row": gap_start,
                "last_row": first - 1,
                **_parse_cell_runs(()),
            }
        yield {"sheet": sheet, "first_row": first, "last_row": last, **cells}
        last_nonempty_row[sheet] = last


def _iter_sheet_rows(xml) -> Iterator[tuple[str, ElementTree.Element]]:
    """Incrementally parse and yield each sheet's row elements, removing them from the tree.

    Unlike ``iterparse``, this avoids Python overhead for the many elements nested inside rows.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := xml.read(CHUNK_BYTES):
        parser.feed(chunk)
        yield from _pop_completed_rows(document, sheet=None, is_closed=False)
    parser.close()
    yield from _pop_completed_rows(document, sheet=None, is_closed=True)


def _pop_completed_rows(
    element: ElementTree.Element, sheet: str | None, is_closed: bool
) -> Iterator[tuple[str, ElementTree.Element]]:
    """Yield fully parsed rows and remove them from the tree, skipping nested tables."""
    num_closed = len(element) if is_closed else len(element) - 1
    for index, child in enumerate(element):
        if child.tag == ROW:
            if sheet is not None and index < num_closed:
                yield sheet, child
        elif child.tag != SHEET:
            yield from _pop_completed_rows(child, sheet, index < num_closed)
        elif sheet is None:
            yield from _pop_completed_rows(
                child, child.get(f"{TABLE}name", ""), index < num_closed
            )
    del element[:num_closed]


def _parse_cell_runs(row) -> dict[str, list]:
    """Parse a row into run-length encoded cells, omitting trailing empty cells."""
    last_cols, kinds, values = [], [], []
    last_col = last_nonempty_col = 0
    for cell in row:
        if cell.tag not in CELLS:
            continue
        repeat_count = _parse_count(cell, COLUMN_REPEAT)
        last_col += repeat_count
        kind, attribute = VALUE_TYPES.get(cell.get(VALUE_TYPE), (None, None))
        if kind is None:
            continue
        if last_col > LAST_POSITION:
            raise ValueError(f"a cell lies in column {last_col}")
        value = cell.get(attribute)
        if kind == "string":
            paragraphs = [
                _extract_text(child) for child in cell if child.tag in PARAGRAPHS
            ]
            value = "\n".join(paragraphs) if paragraphs else value or ""
        if last_col - repeat_count > last_nonempty_col:
            last_cols.append(last_col - repeat_count)
            kinds.append("empty")
            values.append(None)
        last_nonempty_col = last_col
        last_cols.append(last_col)
        kinds.append(kind)
        values.append(value)
    return {"last_cols": last_cols, "kinds": kinds, "values": values}


def _extract_text(element: ElementTree.Element) -> str:
    parts = [element.text or ""]
    for child in element:
        if child.tag in SPACING:
            parts.append(SPACING[child.tag] * int(child.get(f"{TEXT}c", 1)))
        elif child.tag != f"{OFFICE}annotation":
            parts.append(_extract_text(child))
        parts.append(child.tail or "")
    return "".join(parts)


def _parse_count(element: ElementTree.Element, attribute: str) -> int:
    count = int(element.get(attribute, 1))
    if count < 1:
        raise ValueError(f"a row or cell is repeated {count} times")
    return count
