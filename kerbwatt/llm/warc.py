"""Write pages as WARC archives with deduplicated payloads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    substring_index,
    when,
)

from kerbwatt.llm.scratch import short_lived_shuffles, store
from kerbwatt.llm.skew import broadcast_if_small, with_salted_aggregates
from kerbwatt.llm.tables import read_corpus_table, text_or_empty
from kerbwatt.llm.warc_reader import read_warc
from kerbwatt.runtime import scratch_folder, short_lived_stages

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_page
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id < last_page, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_page, NULL) AS refers_to
FROM payloads
"""


def write_warc(
    pages: DataFrame,
    path: str,
    min_shared_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC 1.1 record per ``page_id``, ``url`` and ``html`` row to a new directory.

    Among pages with an identical payload of at least ``min_shared_bytes``, the one with the largest
    id is written as a ``response`` and the rest as ``revisit`` records that refer to it. Each task
    writes an uncompressed archive through Spark's text writer, so the files are named
    ``part-*.txt`` and are committed only if the whole job succeeds. ``captured_at`` sets
    ``WARC-Date`` and defaults to the current time.

    A null html becomes an empty payload, and a null or empty url becomes ``about:blank``.
    Whitespace and control characters in a url are replaced with ``%20``. Duplicate rows are each
    written with the same record id, and a row with a null id is always a response. Other columns
    are ignored, and empty input produces an empty archive. Payloads are never split across records.
    """
    spark = pages.sparkSession
    payloads = pages.select(col("page_id").cast("long"), "url", text_or_empty("html"))
    payloads = payloads.withColumn("digest", sha1("html"))
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with short_lived_stages(spark), short_lived_shuffles(spark):
        revisits = broadcast_if_small(_find_revisits(payloads, min_shared_bytes))
        records = payloads.join(revisits, ["page_id", "digest"], "left").select(
            _format_record(warc_date)
        )
        records.write.text(path, compression="none", lineSep=2 * _CRLF)


def parse_page_id(record_id: Column) -> Column:
    """Extract the ``page_id`` from a ``write_warc`` record id. Return null for other ids."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read the archives back, and summarize each page's record.

    Size and digest are computed from the payload for responses, and read from headers for revisits.
    """
    output_dir = output_dir or scratch_folder(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    headers = col("headers")
    is_response = col("record_type") == "response"
    declared_size = regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, output_dir).select(
        parse_page_id(headers["warc-record-id"]).alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def _find_revisits(payloads: DataFrame, min_shared_bytes: int) -> DataFrame:
    large_payloads = payloads.filter(octet_length("html") >= min_shared_bytes)
    digests = store(large_payloads.select("page_id", "digest").dropna())
    with_original = with_salted_aggregates(
        digests, ["digest"], ["page_id"], F.max("page_id").alias("original")
    )
    return store(with_original.filter(col("page_id") < col("original")).distinct())


def _format_record(warc_date: str) -> Column:
    is_revisit = col("original").isNotNull()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("html"),
    }
    http_headers = _format_headers("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, "").otherwise(col("html"))
    url = nullif(regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), lit(""))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_headers) + octet_length(body),
    }
    return concat(_format_headers("WARC/1.1", warc_fields), http_headers, body)


def _record_id(id_column: str) -> Column:
    page_id = coalesce(col(id_column).cast("string"), lit("none"))
    return concat(lit("<urn:page:"), page_id, lit(":"), "digest", lit(">"))


def _format_headers(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format the start line, the non-null header fields and the terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws(_CRLF, lit(start_line), *lines, lit(_CRLF))
