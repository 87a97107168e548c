"""Read the corpus tables and deduplicate documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, octet_length, struct

from kerbwatt.runtime import repartition_small_scan
from kerbwatt.sources import filesystem
from kerbwatt.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from a data directory."""
    return spark.read.parquet(filesystem.escape_glob(table_path(data_dir, table_name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` with at least one partition per core."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column_name).cast("string"), lit("")).alias(column_name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text.

    All rows with a null id are kept. The duplicate check only needs the id column, so no text is
    shuffled when ids are already unique.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    nested_docs = docs_with_id.select(
        "doc_id", text_or_empty(), struct("*").alias("row")
    )
    deduplicated = (
        nested_docs.groupBy("doc_id")
        .agg(max_by("row", "text").alias("row"))
        .select("row.*")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0
