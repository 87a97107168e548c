"""Hierarchy diagnostics: cycle detection, subtree statistics and name/code ancestor mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from kerbwatt.operators.closure import transitive_closure
from kerbwatt.operators.joins import join_skewed
from kerbwatt.plans.hierarchy.models import (
    compute_lookup_closure,
    build_drilldown_paths,
)
from kerbwatt.registry import job
from kerbwatt.runtime import run_concurrently, stage
from kerbwatt.sources.tables import read_table

# Pruning continues while a pass retains less than this fraction of the edges. A long chain loses
# only its two end edges per pass, so it is left to the transitive closure, which doubles the path
# length on each iteration.
PRUNING_RATIO_THRESHOLD = 0.9


def find_cycles(lookup: DataFrame) -> DataFrame:
    """Return the cycle details for each region code that is its own ancestor.

    ``cycle_id`` is the smallest code in the strongly connected component, and ``members`` is the
    size of that component.
    """
    edges = _prune_acyclic_edges(
        lookup.select("region_ons", "parent_ons").dropna().distinct()
    )
    ancestors = transitive_closure(edges).toDF("member", "region_ons", "distance")

    parent_ancestors = ancestors.toDF("region_ons", "parent_ons", "distance")
    cycle_lengths = (
        edges.join(parent_ancestors, ["region_ons", "parent_ons"])
        .groupBy("region_ons")
        .agg(expr("min(distance) + 1 AS shortest_loop"))
    )
    descendants = ancestors.toDF("region_ons", "member", "distance")
    components = (
        ancestors.join(descendants, ["region_ons", "member"], "left_semi")
        .groupBy("region_ons")
        .agg(F.min("member").alias("cycle_id"), F.count("*").alias("members"))
    )
    return components.join(cycle_lengths, "region_ons")


def _prune_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Iteratively drop edges that lack a predecessor or successor, as they cannot be in a cycle."""
    count = None
    while True:
        parents = edges.selectExpr("parent_ons AS region_ons").distinct()
        children = edges.selectExpr("region_ons AS parent_ons").distinct()
        with_predecessor = join_skewed(edges, parents, ["region_ons"], "left_semi")
        edges = stage(
            join_skewed(with_predecessor, children, ["parent_ons"], "left_semi")
        )
        previous_count, count = count, edges.count()
        if not count or (
            previous_count and count >= PRUNING_RATIO_THRESHOLD * previous_count
        ):
            return edges


def compute_subtree_stats(closure: DataFrame) -> DataFrame:
    """Compute each region's child, descendant and leaf counts and its min and max leaf distance."""
    pairs = closure.dropna()
    parents = pairs.filter("distance = 1").selectExpr(
        "ancestor_ons AS descendant_ons", "true AS is_parent"
    )
    flagged_pairs = pairs.join(parents.distinct(), "descendant_ons", "left")
    leaf_distance = when(expr("distance > 0 AND is_parent IS NULL"), col("distance"))
    return flagged_pairs.groupBy(col("ancestor_ons").alias("region_ons")).agg(
        expr("count_if(distance = 1) AS children"),
        expr("count_if(distance > 0) AS descendants"),
        F.count(leaf_distance).alias("leaves"),
        F.min(leaf_distance).alias("nearest_leaf"),
        F.max(leaf_distance).alias("farthest_leaf"),
    )


def find_ancestor_mismatches(
    lookup: DataFrame, closure: DataFrame, paths: DataFrame
) -> DataFrame:
    """Compare each region's ancestor names as resolved by parent code and by parent name."""
    names = lookup.selectExpr(
        "region_ons AS ancestor_ons", "region_name AS name"
    ).distinct()
    ancestors_by_code = join_skewed(
        closure.dropna(), names, ["ancestor_ons"]
    ).selectExpr(
        "descendant_ons AS region_ons", "name", "true AS by_code", "0 AS paths"
    )
    ancestors_by_name = (
        paths.filter("region_ons IS NOT NULL")
        .selectExpr("region_ons", "copies", "posexplode(names) AS (level, name)")
        .selectExpr(
            "region_ons",
            "name",
            "false AS by_code",
            "if(level = 0, copies, 0) AS paths",
        )
    )
    return (
        ancestors_by_code.union(ancestors_by_name)
        .groupBy("region_ons", "name")
        .agg(
            expr("every(by_code) AS code_only"),
            expr("every(NOT by_code) AS name_only"),
            expr("sum(paths) AS paths"),
        )
        .groupBy("region_ons")
        .agg(
            expr("sum(paths) AS level_rows"),
            expr("count(name) FILTER (WHERE code_only) AS only_by_code"),
            expr("count(name) FILTER (WHERE name_only) AS only_by_name"),
        )
        .filter("level_rows = 0 OR only_by_code + only_by_name > 0")
        .selectExpr(
            "region_ons",
            "if(level_rows = 0, 'not_in_levels', 'ancestors_differ') AS problem",
            "level_rows",
            "only_by_code",
            "only_by_name",
        )
    )


@job
def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that are their own ancestors, with component size and shortest cycle length."""
    return find_cycles(read_table(spark, data_dir, "region_lookup"))


@job
def subtree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and leaf depth range of each region's subtree."""
    return compute_subtree_stats(compute_lookup_closure(spark, data_dir))


@job
def hierarchy_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions whose ancestors differ between the level table and the closure."""
    lookup = read_table(spark, data_dir, "region_lookup")
    closure, paths = run_concurrently(
        spark,
        lambda: transitive_closure(lookup),
        lambda: stage(build_drilldown_paths(lookup)),
    )
    return find_ancestor_mismatches(lookup, closure, paths)
