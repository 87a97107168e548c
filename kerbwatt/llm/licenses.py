"""Detect licences by the digest of their canonical form.

Two texts are the same licence if they differ only in case, punctuation, layout, list markers,
copyright lines or equivalent spellings. Changing a single word changes the digest, so matching is
exact rather than fuzzy. Each paragraph and line is looked up in addition to the full text, because
web pages state their licence on a separate line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_union,
    col,
    collect_set,
    concat,
    explode_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from kerbwatt.llm.license_catalogue import known_licenses
from kerbwatt.llm.scratch import store
from kerbwatt.llm.skew import lookup
from kerbwatt.llm.tables import (
    deduplicate_documents,
    select_id_and_text,
    read_documents,
)

# Spelling variants (as stems) that are equivalent in a licence, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
# Equivalent phrases, handled separately because they can span a line break.
EQUIVALENT_PHRASES = {"copyrightowner": "copyrightholder"}
_LINE_PREFIX = r"[^\p{L}\p{N}\n]{0,80}?"
# Require a year, symbol or placeholder to avoid matching a clause that wraps at "copyright".
_COPYRIGHT = r"(?:copyright:?[ \t]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4})[^\n]*"
_RIGHTS_RESERVED = rf"(?:\n{_LINE_PREFIX}all rights reserved\.?)?"
_LIST_MARKER = r"(?:\d\d?|[a-z]|[ivx]{2,4})[.)][ \t]"
_IGNORED = rf"\n{_LINE_PREFIX}(?:{_COPYRIGHT}{_RIGHTS_RESERVED}|{_LIST_MARKER})"


def canonical_lines(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and newlines, using canonical spellings."""
    lines = concat(lit("\n"), lower(regexp_replace(text, r"\r\n?", "\n")))
    cleaned = replace(regexp_replace(lines, _IGNORED, "\n"), lit("&"), lit("and"))
    stripped = regexp_replace(replace(cleaned, lit(" ")), r"[^\p{L}\p{N}\n]+", "")
    return _normalize_spelling(stripped, EQUIVALENT_SPELLINGS)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match documents against a catalogue of ``license`` and ``text`` (default: the built-in one).

    Returns ``doc_id``, the ``digest`` of the canonical text, the ``license`` matching the full text
    (if any), and ``licenses``, an array of all matches on the full text or any paragraph or line.

    Null text is treated as empty, and text without letters or digits matches nothing. Rows are
    deduplicated by id, keeping the greatest text; rows with a null id produce one row per digest.
    Catalogue entries containing a null are ignored. If several entries share a digest, ``licenses``
    lists them all and ``license`` is the first by name. Other columns are ignored, empty input
    returns no rows, and texts are never truncated.
    """
    if catalogue is None:
        catalogue = known_licenses(docs.sparkSession)
    entries = catalogue.select(
        "license", _digest(canonical_lines(col("text"))).alias("unit")
    )
    known_digests = store(
        entries.dropna().filter(col("unit") != _digest(lit(""))).distinct()
    )

    texts = deduplicate_documents(select_id_and_text(docs))
    canonical = texts.select("doc_id", canonical_lines(col("text")).alias("lines"))
    segments = array_union(split("lines", "\n\n"), split("lines", "\n"))
    hashed = canonical.withColumns({"digest": _digest(col("lines")), "parts": segments})
    digests = array_prepend(transform("parts", _digest), col("digest"))
    exploded = hashed.select("doc_id", "digest", explode_outer(digests).alias("unit"))

    is_full_text = col("unit") == col("digest")
    joined = lookup(exploded, known_digests, "unit", ["doc_id"], "left")
    grouped = joined.filter(is_full_text | col("license").isNotNull()).groupBy(
        "doc_id", "digest"
    )
    return grouped.agg(
        F.min(when(is_full_text, col("license"))).alias("license"),
        sort_array(collect_set("license")).alias("licenses"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licences that match each document in full or appear within it."""
    return scan_licenses(read_documents(spark, data_dir))


def _normalize_spelling(text: Column, spellings: dict[str, str]) -> Column:
    for variant, canonical in spellings.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _digest(lines: Column) -> Column:
    return sha2(_normalize_spelling(replace(lines, lit("\n")), EQUIVALENT_PHRASES), 256)
