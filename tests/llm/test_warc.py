import gzip
import random
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbwatt.llm.warc import WARC_ROUND_TRIP_SQL, warc_round_trip, write_warc
from kerbwatt.llm.warc_reader import read_warc
from kerbwatt.llm.warc_records import open_range
from tests.llm.corpus import assert_matches_sql
from tests.support import arrow_table, assert_same_rows, make_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string, original string"


def record(payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n b\r\ncontent-length: {len(payload)}"
    return header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def test_sample_pages_round_trip_matches_sql(spark, sample_dir):
    assert_matches_sql(
        warc_round_trip(spark, sample_dir), WARC_ROUND_TRIP_SQL, sample_dir
    )


def test_round_trip_handles_revisits_and_edge_cases(spark, tmp_path):
    shared = "é" * 500
    small = "s" * 999
    nested = record(b"inner").decode() * 3
    # The line break in the first URL is a synthetic header injection attempt.
    pages = [
        (1, "http://a.example/\r\nContent-Length: 0", shared, "revisit", 7),
        (1, None, shared, "revisit", 7),
        (7, "", shared, "response", None),
        (-2, "u", shared, "revisit", 7),
        (None, "u", shared, "response", None),
        (3, "u", small, "response", None),
        (4, "u", small, "response", None),
        (5, "u", None, "response", None),
        (6, "u", "\r\n\r\n" + nested, "response", None),
        (8, "u", "long " * 2_000_000, "response", None),
    ]
    pq.write_table(
        arrow_table(PAGES_SCHEMA, [page[:3] for page in pages]),
        tmp_path / "pages.parquet",
    )
    payloads = [
        (page_id, (html or "").encode(), *rest) for page_id, _, html, *rest in pages
    ]
    expected = [
        (page_id, len(body), sha1(body).hexdigest(), *rest)
        for page_id, body, *rest in payloads
    ]
    assert_same_rows(warc_round_trip(spark, str(tmp_path)), expected)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(make_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path / "archive"))
    assert read_warc(spark, str(tmp_path / "archive")).isEmpty()


def test_archives_nested_in_payloads_are_not_parsed_as_records(spark, tmp_path):
    # The second decoy ends with its enclosing record, so both point to the same next record.
    decoys = [
        record(b"whole") * 4,
        b"x" * 150 + record(b"merging")[:-4],
        b"WARC/1.1\r\n",
        b"",
    ]
    payloads = [*decoys, record(record(b"twice nested")), b"last"]
    archive_dir = tmp_path / "odd [name] 100%"
    archive_dir.mkdir()
    (archive_dir / "a.warc").write_bytes(b"".join(map(record, payloads)))
    (archive_dir / "empty.warc").touch()

    records = (
        read_warc(spark, str(archive_dir), range_bytes=100).sort("offset").collect()
    )

    assert [bytes(row.payload) for row in records] == payloads
    assert records[-1].headers == {
        "warc-type": "resource",
        "note": "a b",
        "content-length": "4",
    }


def test_truncated_record_raises_if_strict_and_stops_reading_otherwise(spark, tmp_path):
    # The second record is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(
        record(b"sound") + record(record(b"hidden") + b"tail")[:-6]
    )
    with pytest.raises(
        Exception, match=f"no whole WARC record at offset {len(record(b'sound'))}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    records = read_warc(spark, str(tmp_path), strict=False).collect()
    assert [row.payload for row in records] == [b"sound"]


def test_reads_mixed_gzipped_and_uncompressed_archives(spark, tmp_path):
    # Gzip level 0 stores the payload verbatim, so nested members become candidate record starts.
    inner = gzip.compress(record(b"inner")) * 3
    payloads = [
        b"first",
        inner,
        random.Random(0).randbytes(40_000),
        b"",
        b"z" * 3_000_000,
        inner,
    ]
    members = [
        gzip.compress(record(body), 0 if body == inner else 9) for body in payloads
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "b.warc").write_bytes(record(inner))

    records = (
        read_warc(spark, str(tmp_path), range_bytes=150)
        .sort("path", "offset")
        .collect()
    )

    assert [bytes(row.payload) for row in records] == [*payloads, inner]
    assert records[2].offset == len(members[0]) + len(members[1])


def test_gzip_member_without_exactly_one_valid_record_has_no_successor():
    def get_next_offset(data: bytes) -> int | None:
        return open_range(pa.BufferReader(data), 0, 1).successor(0)

    valid_member = gzip.compress(record(b"sound"))
    # These members are intentionally corrupt: truncated, bad checksum, or invalid contents.
    invalid_contents = (
        record(b"a") * 2,
        record(b"a")[:-1],
        b"WARC/1.1\r\n\r\n",
        b"no record at all",
        b"",
    )
    corrupt_members = [
        valid_member[:-1],
        valid_member[:-8] + bytes(8),
        *map(gzip.compress, invalid_contents),
    ]

    assert get_next_offset(valid_member * 2) == len(valid_member)
    assert not any(map(get_next_offset, corrupt_members))


def test_repeated_version_lines_in_payload_add_few_candidates():
    data = record(b"WARC/1.1\r\n" * 100_000) + record(b"next")
    reader = open_range(pa.BufferReader(data), 0, len(data))
    assert len(list(reader.candidates())) == 3
    assert reader.record(reader.successor(0)).block == b"next"
