"""Transitive closure of a parent-child region hierarchy.

The lookup is maintained manually, so it may contain duplicates, multiple parents and cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
)

from kerbwatt.operators.joins import join_skewed
from kerbwatt.runtime import checkpoint, stage

PAIR_COLUMNS = ["ancestor_ons", "descendant_ons"]
# Size limit for broadcasting links, estimated from code lengths plus per-row overhead.
MAX_BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 48
# Limits on the depth and path count of a broadcast traversal before deduplication.
MAX_BROADCAST_STEPS = 10
MAX_BROADCAST_PATHS = 1024


def parent_links(lookup: DataFrame) -> DataFrame:
    """Return distinct ``(region_ons, parent_ons)`` links, without self-loops or unknown parents."""
    links = lookup.select("region_ons", "parent_ons").filter(
        "NOT region_ons <=> parent_ons"
    )
    codes = lookup.selectExpr("region_ons AS parent_ons")
    return join_skewed(links.distinct(), codes.distinct(), ["parent_ons"], "left_semi")


def transitive_closure(lookup: DataFrame) -> DataFrame:
    """Return each distinct ``(ancestor_ons, descendant_ons)`` pair with its shortest ``distance``.

    Every code is its own ancestor at distance 0. A null code can be a descendant but not a parent.
    """
    return reachable_pairs(lookup.select("region_ons"), parent_links(lookup))


def reachable_pairs(codes: DataFrame, links: DataFrame) -> DataFrame:
    """Pair each of ``codes`` with itself, and each region in ``links`` with all its ancestors.

    If the measured size of the links is small enough, they are broadcast and traversed without a
    shuffle. Otherwise the closure is computed for internal nodes only, and the leaves, which make
    up most of a hierarchy, inherit their parents' ancestors in a single join.
    """
    self_pairs = codes.selectExpr("region_ons", "region_ons", "0").toDF(
        *PAIR_COLUMNS, "distance"
    )
    edges = stage(
        links.selectExpr("parent_ons", "region_ons", "1").toDF(*self_pairs.columns)
    )
    steps = _choose_broadcast_steps(edges)
    if steps:
        return _complete_closure(
            self_pairs.union(edges).union(_traverse_ancestors(edges, steps)),
            reach=1 + steps,
        )
    parents = edges.selectExpr("ancestor_ons AS descendant_ons").distinct()
    internal_edges = join_skewed(edges, parents, ["descendant_ons"], "left_semi")
    internal_closure = _complete_closure(internal_edges, reach=1)
    return _shortest_distances(
        self_pairs.union(edges).union(_extend_paths(edges, internal_closure))
    )


def _complete_closure(pairs: DataFrame, reach: int) -> DataFrame:
    """Compute the full closure from all pairs at a distance of at most ``reach``.

    Each iteration doubles ``reach``, so a chain of 1,000 codes takes ten iterations. Cycles never
    produce a shorter distance, so the loop always terminates.
    """
    while True:
        pairs = _shortest_distances(pairs)
        frontier = pairs.filter(col("distance") == reach)
        if frontier.isEmpty():
            return pairs
        pairs = pairs.union(_extend_paths(frontier, pairs))
        reach = 2 * reach


def _shortest_distances(paths: DataFrame) -> DataFrame:
    return stage(paths.groupBy(*PAIR_COLUMNS).agg(F.min("distance").alias("distance")))


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Join each path to the ``extensions`` that start at its ancestor, summing the distances."""
    left = paths.selectExpr("ancestor_ons AS via", "descendant_ons", "distance")
    right = extensions.selectExpr(
        "ancestor_ons", "descendant_ons AS via", "distance AS further"
    )
    return join_skewed(left, right, ["via"]).selectExpr(
        *PAIR_COLUMNS, "distance + further AS distance"
    )


def _choose_broadcast_steps(edges: DataFrame) -> int:
    """Return the depth for ``_traverse_ancestors``, or 0 if edge size or fan-out is too large."""
    row_bytes = octet_length(concat_ws("", *PAIR_COLUMNS)) + ROW_OVERHEAD_BYTES
    region_stats = edges.groupBy("descendant_ons").agg(
        F.sum(row_bytes).alias("bytes"), count("descendant_ons").alias("parents")
    )
    total_bytes, fan_out = region_stats.agg(F.sum("bytes"), F.max("parents")).first()
    if (total_bytes or 0) > MAX_BROADCAST_BYTES:
        return 0
    return max(
        n
        for n in range(MAX_BROADCAST_STEPS + 1)
        if (fan_out or 1) ** n <= MAX_BROADCAST_PATHS
    )


def _traverse_ancestors(edges: DataFrame, steps: int) -> DataFrame:
    """Extend each edge by one to ``steps`` further parent links, using broadcast joins."""
    broadcast_edges = broadcast(edges.select(*PAIR_COLUMNS))
    paths = edges.selectExpr("descendant_ons", "ancestor_ons AS up0")
    for step in range(steps):
        step_edges = broadcast_edges.toDF(f"up{step + 1}", f"from{step}")
        paths = paths.join(step_edges, expr(f"up{step} = from{step}"), "left")
    ancestor_cols = ", ".join(f"up{step + 1}" for step in range(steps))
    return (
        paths.selectExpr(
            "descendant_ons",
            f"posexplode(array({ancestor_cols})) AS (step, ancestor_ons)",
        )
        .filter("ancestor_ons IS NOT NULL")
        .selectExpr(*PAIR_COLUMNS, "step + 2 AS distance")
    )


def strict_pairs(closure: DataFrame) -> DataFrame:
    """Return the pairs whose ancestor and descendant differ."""
    return closure.filter("ancestor_ons <> descendant_ons")


def closure_changes(
    closure: DataFrame, old_lookup: DataFrame, new_lookup: DataFrame
) -> DataFrame:
    """Return the pairs to be ``inserted`` into and ``deleted`` from the old lookup's closure.

    Ancestors can change only for regions whose parents changed and for their descendants, so only
    those regions are recomputed. Once a path reaches an unaffected region, its remaining ancestors
    come from the old closure. Pairs with a null code are excluded.
    """
    closure = closure.select(*PAIR_COLUMNS).dropna()
    old_links = _links_with_self_loops(old_lookup)
    new_links = checkpoint(_links_with_self_loops(new_lookup))
    link_counts = (
        old_links.unionByName(new_links).groupBy("region_ons", "parent_ons").count()
    )
    changed = link_counts.filter("count = 1").select("region_ons")
    changed_roots = changed.distinct().toDF("ancestor_ons")
    descendants = join_skewed(closure, changed_roots, ["ancestor_ons"], "left_semi")
    affected = stage(changed.union(descendants.select("descendant_ons")).distinct())

    affected_links = new_links.join(affected, "region_ons", "left_semi")
    recomputed = reachable_pairs(
        affected_links.select("region_ons"),
        affected_links.filter("region_ons <> parent_ons"),
    )
    boundary_pairs = join_skewed(
        recomputed, affected.toDF("ancestor_ons"), ["ancestor_ons"], "left_anti"
    )
    inherited = boundary_pairs.selectExpr(
        "ancestor_ons AS exit", "descendant_ons"
    ).join(closure.withColumnRenamed("descendant_ons", "exit"), "exit")
    new_pairs = recomputed.select(*PAIR_COLUMNS).union(inherited.select(*PAIR_COLUMNS))
    old_pairs = closure.join(affected, expr("descendant_ons = region_ons"), "left_semi")
    return (
        old_pairs.withColumn("is_new", lit(False))
        .unionByName(new_pairs.withColumn("is_new", lit(True)))
        .groupBy(*PAIR_COLUMNS)
        .agg(bool_and("is_new").alias("only_new"), bool_or("is_new").alias("in_new"))
        .filter("only_new OR NOT in_new")
        .selectExpr(*PAIR_COLUMNS, "if(only_new, 'inserted', 'deleted') AS change")
    )


def _links_with_self_loops(lookup: DataFrame) -> DataFrame:
    """Return the parent links plus a self-loop per code to record that the code exists."""
    self_loops = lookup.selectExpr("region_ons", "region_ons AS parent_ons").distinct()
    return parent_links(lookup).unionByName(self_loops).dropna()
