"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A 20-word item has very low similarity to a 20,000-word document that contains it, so fixed-length
signatures would miss it. Instead, items are partitioned by size, and each partition uses bottom-k
MinHash signatures with its own k: one more than the number of shingles its largest item can be
missing and still count as contained. A containing document must therefore match part of the
signature, so there are no false negatives. Shingles common to many items, such as those of a
prompt, are selected for a signature last. This avoids pairing a document that contains only the
prompt with all of those items.

A document's signature also consists of its smallest hashes: all those up to the maximum signature
value of the partitions it is large enough to contain. It therefore grows with the document.
Candidate pairs come from an equi-join on signatures and are verified against the actual shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbwatt.llm.scratch import store, stored_result
from kerbwatt.llm.skew import broadcast_if_small, lookup, with_salted_aggregates
from kerbwatt.llm.tables import (
    deduplicate_documents,
    select_id_and_text,
    read_corpus_table,
)

# Item sizes within one partition differ by at most this factor.
_SIZE_RATIO = 1.25
# A shingle drops one priority tier each time the number of items containing it grows by this factor.
_COMMON_SHINGLE_RATIO = 8.0

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT kind, id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts)
), shingles AS (
    SELECT DISTINCT kind, id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE kind = 'item'
), pairs AS (
    SELECT d.id AS doc_id, count(*) / any_value(i.size) AS containment
    FROM shingles d JOIN items i USING (shingle) WHERE d.kind = 'document'
    GROUP BY d.id, i.id HAVING 5 * count(*) >= 4 * any_value(i.size)
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN pairs USING (doc_id)
GROUP BY doc_id
"""


@stored_result
def contained_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for pairs at or above ``threshold``.

    Containment is the fraction of an item's distinct shingles found in the document. Words are
    lowercased runs of letters and digits, so matching ignores case, punctuation and layout.

    Texts with fewer than ``shingle_words`` words, including null and empty ones, have no shingles
    and never match. Documents are deduplicated by id, keeping the greatest text, and those with a
    null id are skipped. Items with the same id, including null, are treated as versions of one
    item, and the highest containment is used. Other columns are ignored, empty input returns no
    rows, and texts are never truncated.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1], and a shingle at least one word")
    texts = deduplicate_documents(select_id_and_text(docs)).filter(
        col("doc_id").isNotNull()
    )
    item_sigs = store(_build_item_signatures(items, threshold, shingle_words))
    candidates = store(_find_candidate_pairs(texts, item_sigs, shingle_words))

    shared = _shared_shingles(candidates, texts, item_sigs, shingle_words)
    overlaps = shared.groupBy("doc_id", "item_id", "version", "size").count()
    containment = col("count") / col("size")
    scores = overlaps.groupBy("doc_id", "item_id").agg(
        F.max(containment).alias("containment")
    )
    return scores.filter(col("containment") >= threshold)


def flag_contaminated(docs: DataFrame, items: DataFrame, **kwargs) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the maximum ``containment`` (or 0) per ``doc_id``.

    ``kwargs`` are forwarded to ``contained_items``, which also documents the edge cases.
    """
    matches = contained_items(docs, items, **kwargs)
    ids = docs.select(col("doc_id").cast("long"))
    all_docs = matches.select("doc_id", "containment").unionByName(
        ids, allowMissingColumns=True
    )
    return all_docs.groupBy("doc_id").agg(
        (count("containment") > 0).alias("contaminated"),
        count("containment").alias("n_items"),
        coalesce(F.max("containment"), lit(0.0)).alias("containment"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_starts(width: int) -> Column:
    return when(F.size("words") >= width, sequence(lit(0), F.size("words") - width))


def _shingles(width: int) -> Column:
    starts = _shingle_starts(width)
    return transform(starts, lambda start: concat_ws(" ", *_shingle_at(start, width)))


def _shingle_at(start: Column, width: int) -> list[Column]:
    return [col("words")[start + offset] for offset in range(width)]


def _min_overlap(size: Column, threshold: float) -> Column:
    """Return the shingle count needed to reach the threshold, allowing for floating-point error."""
    return greatest(ceil(size * threshold - 1e-9), lit(1))


def _build_item_signatures(items: DataFrame, threshold: float, width: int) -> DataFrame:
    """Compute the size partition, signature and required match count for each item version."""
    versions = items.select("item_id", _words().alias("words")).distinct()
    hashes = transform(
        _shingle_starts(width), lambda pos: xxhash64(*_shingle_at(pos, width))
    )
    size = col("size")
    shingled = versions.filter(F.size("words") >= width).select(
        "item_id",
        xxhash64("item_id", "words").alias("version"),
        array_distinct(_shingles(width)).alias("shingles"),
        array_distinct(hashes).alias("hashes"),
    )
    shingled = _sort_signature_hashes(store(shingled))
    partitioned = shingled.withColumn("size", F.size("shingles")).withColumns(
        {
            "partition": ceil(log(_SIZE_RATIO, size)),
            "needed": _min_overlap(size, threshold),
        }
    )
    max_size = greatest(floor(F.pow(_SIZE_RATIO, "partition")), size)
    length = least(max_size - _min_overlap(max_size, threshold) + 1, size).cast("int")
    return partitioned.withColumns(
        {
            "signature": F.slice("hashes", 1, length),
            "required": length - size + col("needed"),
        }
    ).drop("hashes")


def _sort_signature_hashes(versions: DataFrame) -> DataFrame:
    """Sort each version's ``hashes`` by frequency tier, then value, so common ones come last."""
    exploded = versions.select("version", explode("hashes").alias("hash"))
    counts = with_salted_aggregates(
        exploded, ["hash"], ["version"], count("*").alias("holders")
    )
    sort_key = struct(
        floor(log(_COMMON_SHINGLE_RATIO, "holders")).alias("tier"), "hash"
    )
    hashes = sort_array(collect_list(sort_key))["hash"].alias("hashes")
    return versions.drop("hashes").join(
        counts.groupBy("version").agg(hashes), "version"
    )


def _find_candidate_pairs(
    texts: DataFrame, item_sigs: DataFrame, width: int
) -> DataFrame:
    """Return the ``doc_id`` and ``version`` pairs with the required number of signature matches."""
    words = texts.select("doc_id", _words().alias("words"))
    docs = words.withColumn(
        "ceiling", _max_signature_value(item_sigs, F.size("words") - width + 1)
    )
    starts = docs.withColumn("start", explode_outer(_shingle_starts(width)))
    hashed = starts.withColumn("hash", xxhash64(*_shingle_at(col("start"), width)))
    doc_sigs = hashed.filter(col("hash") <= col("ceiling")).select("doc_id", "hash")

    index = item_sigs.select("version", "required", explode("signature").alias("hash"))
    matches = lookup(doc_sigs, index, "hash", ["doc_id"]).groupBy(
        "doc_id", "version", "required"
    )
    match_counts = matches.agg(count_distinct("hash").alias("matches"))
    return match_counts.filter(col("matches") >= col("required")).select(
        "doc_id", "version"
    )


def _shared_shingles(
    candidates: DataFrame, texts: DataFrame, item_sigs: DataFrame, width: int
) -> DataFrame:
    """Return one row per shingle shared by the item and document of each candidate pair.

    Each document is shingled once, however many candidate items it has. The cost of each pair is
    proportional to the item's size.
    """
    item_details = item_sigs.select("version", "item_id", "size", "shingles")
    item_shingles = lookup(candidates, item_details, "version", ["doc_id"])
    item_shingles = item_shingles.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )

    candidate_ids = broadcast_if_small(candidates.select("doc_id").distinct())
    docs = texts.join(candidate_ids, "doc_id", "semi").select(
        "doc_id", _words().alias("words")
    )
    shingles = docs.select(
        "doc_id", explode(array_distinct(_shingles(width))).alias("shingle")
    )
    known_shingles = store(
        item_sigs.select(explode("shingles").alias("shingle")).distinct()
    )
    matched_shingles = lookup(shingles, known_shingles, "shingle", ["doc_id"])
    return item_shingles.join(store(matched_shingles), ["doc_id", "shingle"], "semi")


def _max_signature_value(item_sigs: DataFrame, size: Column) -> Column:
    """Return the maximum signature value over partitions a document of this size can contain."""
    bounds = item_sigs.groupBy("partition").agg(
        F.min("needed"), F.max(array_max("signature"))
    )
    limits = [
        when(size >= min_size, lit(limit)) for _, min_size, limit in bounds.collect()
    ]
    # If nullable, Spark would push a null check to the scan and tokenize once per size partition.
    return reduce(greatest, limits, lit(-(2**63)))
