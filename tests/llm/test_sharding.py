from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from kerbwatt.llm.sharding import interleave_shards, stratified_shards, write_shards
from tests.llm.corpus import documents
from tests.support import assert_same_rows, make_dataframe, read_rows, collect_rows


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_preserve_source_proportions_regardless_of_partitioning(spark, tmp_path):
    source_counts = {"hot": 1500, "middle": 403, None: 97, "small": 9}
    docs_df = make_dataframe(
        spark,
        "doc_id bigint, source string",
        enumerate(Counter(source_counts).elements()),
    )

    sharded_df = interleave_shards(docs_df, 8)

    sharded_rows = sharded_df.collect()
    assert_balanced_and_contiguous(sharded_rows, 8)
    shard_counts = Counter((row.source, row.shard) for row in sharded_rows)
    assert all(
        abs(shard_counts[s, shard] - n / 8) <= 2
        for s, n in source_counts.items()
        for shard in range(8)
    )
    assert_same_rows(interleave_shards(docs_df.repartition(5), 8), sharded_rows)
    assert set(collect_rows(interleave_shards(docs_df, 8, seed=1))) != set(
        collect_rows(sharded_rows)
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(sum(row.shard == 3 for row in sharded_rows)))


def test_single_row_sources_are_distributed_across_all_shards(spark):
    docs_df = spark.range(1600).selectExpr(
        "id AS doc_id", "if(id < 800, 'hot', string(id)) AS source"
    )
    shard_counts = Counter(
        row.shard
        for row in interleave_shards(docs_df, 8).collect()
        if row.source != "hot"
    )
    assert all(75 <= shard_counts[shard] <= 125 for shard in range(8))


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (1, "a"), (None, None), (None, ""), (2, "b" * 10**6)]]
)
def test_preserves_edge_case_rows_and_extra_columns(spark, rows):
    docs_df = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS source", "'old' AS shard"
    )
    sharded_rows = interleave_shards(docs_df, 8).collect()
    assert_balanced_and_contiguous(sharded_rows, 8)
    assert_same_rows([row[:-2] for row in sharded_rows], docs_df.drop("shard"))


def test_manifest_covers_every_document(spark, sample_dir):
    manifest = stratified_shards(spark, sample_dir).collect()
    texts = [
        (doc_id, text.encode())
        for doc_id, text, *_ in read_rows(sample_dir, "documents")
    ]
    expected = [(doc_id, len(text) + 1, crc32(text), "rows") for doc_id, text in texts]
    assert_same_rows([row[:4] for row in manifest], expected)
    assert_balanced_and_contiguous(manifest, 8)
