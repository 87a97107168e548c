import statistics
from random import Random

import pytest
from pyspark.sql.functions import asc

from kerbwatt.operators.ranking import (
    gini,
    median,
    top_n_with_ties,
    value_positions,
    with_neighbours,
)
from tests.support import assert_same_rows, make_dataframe

RANDOM = Random(5)
GROUPS = {
    "large": [float(RANDOM.randrange(400)) for _ in range(600)] + [7.0] * 300,
    "even": [1.0, 2.0, 4.0, 9.0],
    "tied_middle": [1.0, 3.0, 3.0, 3.0, 8.0, 9.0],
    "equal": [0.1] * 7,
    "zero": [0.0, 0.0],
    "single": [5.0],
}


@pytest.fixture
def values(spark, settings):
    """Return GROUPS as a DataFrame, disabling AQE coalescing to keep multiple partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return make_dataframe(
        spark,
        "name string, x double",
        [(name, x) for name, xs in GROUPS.items() for x in xs],
    )


def test_value_positions_counts_across_partitions(values):
    expected = [
        (name, x, xs.count(x), sum(y < x for y in xs), sum(y > x for y in xs))
        for name, xs in GROUPS.items()
        for x in set(xs)
    ]
    assert_same_rows(value_positions(values, ["name"], "x"), expected)


def test_neighbours_are_found_across_partitions_but_not_across_groups(values):
    expected = []
    for name, xs in GROUPS.items():
        padded = [None, *sorted(set(xs)), None]
        expected += [(name, *triple) for triple in zip(padded, padded[1:], padded[2:])]
    actual_df = with_neighbours(values.distinct(), ["name"], ["x"])
    assert_same_rows(
        actual_df.select("name", "preceding.x", "x", "following.x"), expected
    )


def test_median_and_gini_match_reference_implementations(values):
    def pairwise_gini(xs: list[float]) -> float | None:
        abs_diff_sum = sum(abs(x - y) for x in xs for y in xs)
        return abs_diff_sum / (2 * len(xs) * sum(xs)) if sum(xs) else None

    summary_df = (
        value_positions(values, ["name"], "x")
        .groupBy("name")
        .agg(median("x"), gini("x"))
    )
    assert_same_rows(
        summary_df,
        [
            (name, statistics.median(xs), pairwise_gini(xs))
            for name, xs in GROUPS.items()
        ],
    )


def test_top_n_keeps_all_ties(values):
    top_df = top_n_with_ties(
        values.filter("name = 'tied_middle'"), ["name"], asc("x"), 2
    )
    assert_same_rows(
        top_df.select("x", "rank"), [(1.0, 1), (3.0, 2), (3.0, 2), (3.0, 2)]
    )
