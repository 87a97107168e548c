"""Read WARC archives in parallel byte ranges, accepting only records reachable from offset 0.

A task that starts mid-file can search for ``WARC/1.1``, but a payload may contain the same bytes,
or even an entire archive. Each task therefore lists every candidate record in its range with its
successor, the offset of the next record according to the declared length. The valid records are
those reachable from offset 0. Pointer jumping finds them, first within each range and then across
ranges, in a number of steps logarithmic in the file size.

In archives with per-record gzip compression, as used by web crawls, candidates are gzip members.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    col,
    element_at,
    explode,
    instr,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substr,
    substring_index,
    transform,
)

from kerbwatt.llm.scratch import store, stored_result
from kerbwatt.llm.warc_records import open_range
from kerbwatt.sources import filesystem

RANGE_BYTES = 8 << 20
_RANGES_PER_TASK = 4
_RECORD_FIELDS = {
    "path": pa.string(),
    "offset": pa.int64(),
    "head": pa.string(),
    "http_headers": pa.string(),
    "payload": pa.binary(),
}


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read a WARC file, or a directory of them, from a filesystem supported by PyArrow.

    Files may be uncompressed or gzipped per record, regardless of extension. A gzip member that
    contains multiple records is not splittable and is treated as corrupt.

    Returns one row per record: ``path``, ``offset``, ``record_type``, ``headers`` keyed by
    lowercase name, ``http_headers`` if present, and the ``payload`` that follows them.

    A truncated or corrupt file raises an error with its path and the offset. If ``strict`` is
    false, the records before that offset are returned instead. Empty files produce no rows. A task
    buffers one range plus at most one additional record, which may be larger than a range.
    """
    files = spark.read.format("binaryFile").load(filesystem.escape_glob(path))
    entry_points = _find_range_entry_points(files.select("path", "length"), range_bytes)
    schema = (
        "path string, offset long, head string, http_headers string, payload binary"
    )
    records = _repartition_ranges(entry_points, "offset").mapInArrow(
        partial(_read_records, strict), schema
    )

    unfolded_headers = regexp_replace("head", r"\r\n[ \t]+", " ")
    fields = regexp_extract_all(unfolded_headers, lit(r"\r\n([^:\r\n]+:[^\r\n]*)"))
    names = transform("fields", lambda field: lower(substring_index(field, ":", 1)))
    with_fields = records.withColumn("fields", fields).withColumn("names", names)

    def get_header_value(name: Column) -> Column:
        field = element_at("fields", array_position("names", name).cast("int"))
        return btrim(substr(field, instr(field, ":") + 1), lit(" \t"))

    keys = array_distinct("names")
    parsed = with_fields.withColumn(
        "headers", map_from_arrays(keys, transform(keys, get_header_value))
    )
    record_type = col("headers")["warc-type"].alias("record_type")
    return parsed.select(
        "path", "offset", record_type, "headers", "http_headers", "payload"
    )


@stored_result
def _find_range_entry_points(files: DataFrame, range_bytes: int) -> DataFrame:
    """Return the offset of each range's first valid record, if any, and its chain's exit offset."""
    files = store(files.filter(col("length") > 0))
    starts = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = _repartition_ranges(files.withColumn("start", explode(starts)), "start")
    schema = "path string, offset long, exit long"
    candidates = store(
        ranges.mapInArrow(partial(_link_candidates, range_bytes), schema)
    )

    file_starts = files.select("path", lit(0).cast("long").alias("offset"))
    entry_offsets = (
        candidates.select("path", col("exit").alias("offset"))
        .distinct()
        .union(file_starts)
    )
    hops = store(candidates.join(entry_offsets, ["path", "offset"], "left_semi"))
    max_ranges = -(-(files.agg(F.max("length")).first()[0] or 0) // range_bytes)
    reachable = _reachable_hops(hops, max_ranges)

    # A reachable offset that is neither a record nor EOF means corruption. Keep it for reporting.
    reachable_offsets = reachable.select("path", col("exit").alias("offset")).union(
        file_starts
    )
    entry_points = reachable_offsets.join(files, "path").filter(
        col("offset") < col("length")
    )
    return entry_points.join(hops, ["path", "offset"], "left")


def _reachable_hops(hops: DataFrame, max_chain_length: int) -> DataFrame:
    """Return the hops reachable from offset 0, doubling the jump distance on each iteration."""
    nodes = hops.withColumns({"jump": col("exit"), "reached": col("offset") == 0})
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        jump_targets = nodes.filter("reached").select(
            "path", col("jump").alias("offset")
        )
        next_jumps = nodes.select(
            "path", col("offset").alias("jump"), col("jump").alias("further")
        )
        joined = nodes.join(
            jump_targets.withColumn("landed", lit(True)), ["path", "offset"], "left"
        )
        nodes = store(
            joined.join(next_jumps, ["path", "jump"], "left").select(
                *hops.columns,
                col("further").alias("jump"),
                (col("reached") | col("landed").isNotNull()).alias("reached"),
            )
        )
    return nodes.filter("reached")


def _repartition_ranges(ranges: DataFrame, offset_column: str) -> DataFrame:
    """Repartition to a few ranges per task. The rows are so small that Spark would use one task."""
    num_cores = ranges.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(
        max(num_cores, ranges.count() // _RANGES_PER_TASK), "path", offset_column
    )


def _open_file(path: str) -> pa.NativeFile:
    fs, fs_path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    return fs.open_input_file(fs_path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _link_candidates(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record with the offset where its chain exits the range or breaks."""
    for row in _rows(batches):
        with _open_file(row["path"]) as file:
            reader = open_range(file, row["start"], size)
            links = [
                (pos, next_pos)
                for pos in reader.candidates()
                if (next_pos := reader.successor(pos))
            ]
        if not links:
            continue
        offsets, successors = np.array(links).T + row["start"]
        next_idx = np.minimum(np.searchsorted(offsets, successors), len(links) - 1)
        tail_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(links))
        )
        for _ in range(len(links).bit_length()):
            tail_idx = tail_idx[tail_idx]
        paths = pa.repeat(row["path"], len(links))
        yield pa.record_batch(
            {"path": paths, "offset": offsets, "exit": successors[tail_idx]}
        )


def _read_records(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        path, start = row["path"], row["offset"]
        size = (row["exit"] or start + 1) - start
        records, pos = [], 0
        with _open_file(path) as file:
            reader = open_range(file, start, size)
            while pos < size and (record := reader.record(pos)):
                records.append((path, start + pos, *record.parts()))
                pos = record.successor
        if strict and pos < size:
            raise ValueError(f"{path} has no whole WARC record at offset {start + pos}")
        if records:
            yield pa.record_batch(list(zip(*records)), schema=pa.schema(_RECORD_FIELDS))
