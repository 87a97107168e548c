"""Helpers for starting checkpointed streaming queries and running them over the input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbwatt.runtime import short_lived_stages
from kerbwatt.sources.arrivals import read_table_stream
from kerbwatt.sources.batches import KeyedTable
from kerbwatt.sources.warehouse import Warehouse


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or changed rows to ``write_batch``.

    The query resumes from the checkpoint for ``name``. It stops after processing all available
    data, unless a ``trigger_interval`` such as ``1 hour`` is set. After a failure, ``write_batch``
    is called again with the same batch.
    """

    def write_and_clean_up(batch_df: DataFrame, batch: int) -> None:
        with short_lived_stages(warehouse.spark):
            write_batch(batch_df, batch)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/progress/{name}")
        .trigger(**trigger)
        .foreachBatch(write_and_clean_up)
        .start()
    )


def merge_updates(table: KeyedTable, updates: DataFrame, batch: int) -> None:
    """Upsert the changed rows of a streaming aggregation into ``table``."""
    if batch < table.next_batch():
        # This batch is already written, but the aggregation only commits its state if evaluated.
        updates.write.format("noop").mode("append").save()
    table.merge(batch, updates)


def process_available_files(
    start_query: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    *names: str,
) -> None:
    """Call ``start_query`` with a stream per table and block until all new files are processed."""
    start_query(
        *[read_table_stream(spark, data_dir, name) for name in names]
    ).awaitTermination()
