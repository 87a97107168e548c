"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from kerbwatt.llm.scratch import store
from kerbwatt.llm.skew import with_salted_aggregates

EDGES_PER_TASK = 1_000_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in the id pairs to its ``root``, the minimum id in its component.

    Root nodes have no row of their own. Each task first contracts a bounded partition of the edges
    locally. The number of iterations needed to merge the results is logarithmic in the size of the
    largest component, and no iteration collects all of a node's neighbours in one place.
    """
    edges = store(_orient_edges(pairs))
    partitioned = edges.repartition(edges.count() // EDGES_PER_TASK + 1)
    edges = store(partitioned.mapInArrow(_contract_edges, edges.schema))
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def local_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, computed within a single task."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        for _ in range(num_nodes.bit_length()):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        ids, indices = np.unique(edges, return_inverse=True)
        roots = ids[local_component_roots(len(ids), *indices.reshape(edges.shape))]
        yield pa.record_batch({"node": ids, "root": roots}).filter(roots < ids)


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("a", "b").filter(col("a") != col("b"))
    return (
        edges.select(greatest("a", "b"), least("a", "b"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_salted_aggregates(
        edges, ["node"], ["root"], F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    neighbours = _with_min_neighbour(edges.union(edges.select("root", "node")))
    larger_neighbours = neighbours.filter(col("root") > col("node"))
    return _orient_edges(larger_neighbours.select("root", least("node", "least")))


def _small_star(edges: DataFrame) -> DataFrame:
    neighbours = _with_min_neighbour(edges)
    return _orient_edges(neighbours.select(explode(array("node", "root")), "least"))
