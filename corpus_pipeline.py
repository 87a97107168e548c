"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing ``labels`` and ``benchmark``. Every stage except the
last preserves the input columns. Rows are deduplicated by ``doc_id``, keeping the row with the
maximum text value. Empty input produces empty output, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2, size

from kerbwatt.llm.bpe import default_tokenizer, encode_texts
from kerbwatt.llm.decontamination import contained_items
from kerbwatt.llm.near_duplicates import near_duplicate_classes
from kerbwatt.llm.quality import judge_quality
from kerbwatt.llm.scratch import stored_result
from kerbwatt.llm.skew import broadcast_if_small
from kerbwatt.llm.suffixes import remove_repeated_bytes
from kerbwatt.llm.tables import deduplicate_documents, read_corpus_table, read_documents


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, have null or empty text, or have a null id."""
    docs = deduplicate_documents(docs.filter(col("doc_id").isNotNull()))
    quality_results = judge_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _exclude_rejected(docs, quality_results.filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and all rows with a null id.

    Null and empty texts form a single cluster.
    """
    docs = deduplicate_documents(docs)
    return _exclude_rejected(
        docs, near_duplicate_classes(docs).filter(col("doc_id") != col("class_id"))
    )


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 100-byte spans that occurred earlier in the corpus, and update ``n_chars``.

    Documents are kept even if their text becomes empty. Rows with a null text or id are left
    unchanged.
    """
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", coalesce(length, "document.n_chars"))
    return (
        remove_repeated_bytes(docs)
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null text or id are kept."""
    docs = deduplicate_documents(docs)
    return _exclude_rejected(
        docs, contained_items(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``ids`` and the SHA-256 of the decoded text.

    A null text produces no tokens.
    """
    encoded = encode_texts(
        deduplicate_documents(docs), default_tokenizer(), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_spans),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""

    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream, (_, last_stage) = stages
        return last_stage(
            spark,
            stored_result(apply_stages)(docs, upstream) if upstream else docs,
            sf_dir,
        )

    return apply_stages(read_documents(spark, sf_dir), STAGES)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
