"""Tests for the data skew helpers and scratch tables."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import count

from kerbwatt.llm import occurrences, skew
from kerbwatt.llm.components import connected_components
from kerbwatt.llm.occurrences import POSSIBLY_SHARED, Occurrences, find_match_positions
from kerbwatt.llm.scratch import store, stored_result
from tests.support import make_dataframe, largest_task_share, collect_rows

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_salted_aggregation_distributes_hot_key_across_tasks(spark, settings):
    settings(NO_BROADCAST_SETTINGS)
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 4 = 0, id, 1) AS key")
    aggregated_df = skew.with_salted_aggregates(
        skewed_df, ["key"], ["id"], count("*").alias("members")
    )
    assert dict(collect_rows(aggregated_df.groupBy("members").count())) == {
        1: 1500,
        4500: 4500,
    }
    assert largest_task_share(aggregated_df) < 0.2


def test_lookup_uses_salted_join_above_broadcast_threshold(
    spark, settings, monkeypatch
):
    settings(NO_BROADCAST_SETTINGS)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10)
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 4 = 0, id, 1) AS key")
    lookup_df = make_dataframe(
        spark, "key bigint, name string", [(1, "hot"), (4, "cold"), (5, "unused")]
    )
    joined_df = skew.lookup(skewed_df, lookup_df, "key", ["id"], "left")
    assert dict(collect_rows(joined_df.groupBy("name").count())) == {
        "hot": 4500,
        "cold": 1,
        None: 1499,
    }
    assert largest_task_share(joined_df) < 0.2


def test_overflowing_shard_is_compacted_without_losing_matches(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr(occurrences, "SHARD_OCCURRENCES", 1)

    def extract_occurrences(chunk):
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), 2)
        positions = np.arange(len(doc_ids)) % 2
        keys = np.where(positions, 1000, doc_ids % 39).astype(np.uint64)
        return Occurrences(keys, doc_ids, positions), keys * 0

    docs_df = spark.range(0, 40, 1, 2).selectExpr("id AS doc_id", "'' AS text")
    matches = find_match_positions(
        docs_df, extract_occurrences, POSSIBLY_SHARED, expected=0
    ).collect()
    actual = {doc_id: sorted(positions) for doc_id, positions in matches}
    assert actual == {
        doc_id: [0, 1] if doc_id in (0, 39) else [1] for doc_id in range(40)
    }


@pytest.mark.parametrize("edges_per_task", [3, 100])
def test_finds_connected_components_of_shuffled_chain_and_star(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr("kerbwatt.llm.components.EDGES_PER_TASK", edges_per_task)
    chain = random.Random(1).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 60)),
        (70, 70),
        (99, 50),
    ]
    roots = dict(
        collect_rows(
            connected_components(make_dataframe(spark, "a bigint, b bigint", edges))
        )
    )
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [99, *range(51, 60)], 50
    )


def test_stored_result_cleans_up_intermediate_scratch_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("kerbwatt-*"))
    result_df = stored_result(lambda df: store(store(df)))(spark.range(3))
    assert result_df.count() == 3
    assert len(set(checkpoint_dir.glob("kerbwatt-*")) - existing_paths) == 1
