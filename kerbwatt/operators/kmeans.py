"""Deterministic k-means, independent of input order and partitioning.

Spark ML samples its initial centres per partition and may leave a cluster empty. This
implementation initializes from equal-frequency bins and sums with exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    zip_with,
)

from kerbwatt.operators.ranking import value_positions
from kerbwatt.runtime import checkpoint

Centres = list[list[float]]


def kmeans(df: DataFrame, features_col: str, k: int) -> DataFrame:
    """Cluster the array column ``features_col``, adding ``cluster`` and ``distance`` to its centre.

    No cluster is empty, and there are fewer than ``k`` only if there are fewer distinct points.
    Iteration continues until the assignments converge. Only centres are collected to the driver.
    """
    df = checkpoint(df)
    centres = _compute_centres(
        _assign_initial_clusters(df, features_col, k), features_col
    )
    history = []
    while True:
        history.append(centres)
        assigned = df.withColumn(
            "cluster", _nearest_centre(features_col, centres)["cluster"]
        )
        new_centres = _compute_centres(assigned, features_col)
        # Rounding could make assignments oscillate, so stop on any previously seen set of centres.
        if new_centres in history:
            break
        centres = _reseed_empty_clusters(df, features_col, new_centres, len(centres))
    assigned_centre = get(_centres_literal(new_centres), col("cluster"))
    return assigned.withColumn(
        "distance", sqrt(_squared_distance(features_col, assigned_centre))
    )


def _reseed_empty_clusters(
    df: DataFrame, features_col: str, centres: Centres, k: int
) -> Centres:
    """Reseed each empty cluster with the point farthest from its nearest centre."""
    while len(centres) < k:
        farthest = F.max(
            struct(_nearest_centre(features_col, centres)["gap"], features_col)
        )[features_col]
        centres = [*centres, df.agg(farthest).first()[0]]
    return centres


def _assign_initial_clusters(df: DataFrame, features_col: str, k: int) -> DataFrame:
    """Split the distinct points into equal-frequency bins, ordered by coordinate sum."""
    coordinate_sum = aggregate(features_col, lit(0.0), lambda acc, x: acc + x)
    points = df.select(
        lit(0).alias("all"),
        struct(coordinate_sum.alias("height"), features_col).alias("place"),
    )
    bin_index = expr(
        f"int(below * least({k}, below + above + 1) DIV (below + above + 1))"
    )
    return value_positions(points.distinct(), ["all"], "place").select(
        f"place.{features_col}", bin_index.alias("cluster")
    )


def _compute_centres(assigned: DataFrame, features_col: str) -> Centres:
    coordinates = assigned.select(
        "cluster", posexplode(features_col).alias("axis", "coordinate")
    )
    means = coordinates.groupBy("cluster", "axis").agg(
        expr("double(sum(CAST(coordinate AS decimal(38, 18)))) / count(*)")
    )
    centres: dict[int, list[float]] = {}
    for cluster, _, mean in sorted(means.collect()):
        centres.setdefault(cluster, []).append(mean)
    return list(centres.values())


def _centres_literal(centres: Centres) -> Column:
    return from_json(lit(repr(centres)), "array<array<double>>")


def _squared_distance(features_col: str, centre: Column) -> Column:
    diffs = zip_with(features_col, centre, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_centre(features_col: str, centres: Centres) -> Column:
    """Return the nearest centre's index as ``cluster`` and its squared distance as ``gap``."""

    def build_candidate(centre: Column, index: Column) -> Column:
        return struct(
            _squared_distance(features_col, centre).alias("gap"), index.alias("cluster")
        )

    return array_min(transform(_centres_literal(centres), build_candidate))
