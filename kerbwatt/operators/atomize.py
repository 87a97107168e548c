"""Filter hierarchical facts to the finest reported level and roll them up to ancestor regions."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from kerbwatt.functions.date_sets import date_bit, date_block, contains_date
from kerbwatt.operators.closure import strict_pairs
from kerbwatt.operators.joins import join_skewed

# A roll-up task holds at most one total per combination of closure pair and key.
PAIRS_PER_TASK = 50_000


def expand_to_ancestors(facts: DataFrame, closure: DataFrame) -> DataFrame:
    """Replicate each fact per ancestor in ``closure``, setting ``region_ons`` to that ancestor."""
    pairs = closure.selectExpr("ancestor_ons AS region_ons", "descendant_ons")
    descendant_facts = facts.withColumnRenamed("region_ons", "descendant_ons")
    return descendant_facts.join(pairs, "descendant_ons").select(*facts.columns)


def reported_dates(facts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return bitmasks of the reported ``quarter`` dates as ``region_ons, *within, block, dates``."""
    keys = ["region_ons", *within]
    date_bits = facts.dropna(subset=[*keys, "quarter"]).select(
        *keys, date_block("quarter").alias("block"), date_bit("quarter").alias("dates")
    )
    return union_date_sets(date_bits)


def union_date_sets(date_sets: DataFrame) -> DataFrame:
    """Merge the ``dates`` bitmasks with bitwise OR, grouping by all other columns."""
    keys = [column for column in date_sets.columns if column != "dates"]
    return date_sets.groupBy(*keys).agg(bit_or("dates").alias("dates"))


def covered_dates(
    facts: DataFrame, closure: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the union of ``reported_dates`` over each region's strict descendants."""
    return union_date_sets(
        expand_to_ancestors(reported_dates(facts, within), strict_pairs(closure))
    )


def mark_covered(facts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add a ``covered`` flag: whether the fact's region and quarter appear in ``covered_dates``."""
    keys = [column for column in coverage.columns if column != "dates"]
    joined = join_skewed(
        facts.withColumn("block", date_block("quarter")), coverage, keys, "left"
    )
    return joined.select(
        *facts.columns, contains_date("dates", "quarter").alias("covered")
    )


def drop_covered(facts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Drop the facts whose region and quarter appear in ``covered_dates``."""
    return mark_covered(facts, coverage).filter("NOT covered").drop("covered")


def atomize(
    facts: DataFrame,
    closure: DataFrame,
    within: Sequence[str] = (),
    join_hint: str | None = None,
) -> DataFrame:
    """Drop every fact whose region has a descendant with a fact for the same ``quarter``.

    Values are ignored: any descendant row, even one with a suppressed value, removes its
    ancestors' rows. Facts with a null or unknown region code or a null quarter are kept and never
    remove other rows. Each group defined by the ``within`` columns is processed independently.
    ``join_hint`` sets the strategy for joining ``covered_dates`` to the facts.
    """
    coverage = covered_dates(facts, closure, within)
    return drop_covered(facts, coverage.hint(join_hint) if join_hint else coverage)


def finest_regions(
    df: DataFrame, closure: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Drop regions with a descendant in the same group, like ``atomize`` for undated rows."""
    keys = ["region_ons", *within]
    coverage = expand_to_ancestors(
        df.select(*keys).distinct(), strict_pairs(closure)
    ).distinct()
    return join_skewed(df, coverage, keys, "left_anti")


def roll_up(totals: DataFrame, closure: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the totals of each region and all its descendants, grouped by ``keys``.

    All non-key columns are summed. Every row contributes to the root region, but partial
    aggregation combines those contributions before the shuffle.
    """
    group_cols = ["region_ons", *keys]
    sums = [
        F.sum(name).alias(name) for name in totals.columns if name not in group_cols
    ]
    return expand_to_ancestors(totals, closure).groupBy(*group_cols).agg(*sums)


def roll_up_atomic(
    atomic_facts: DataFrame, closure: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``roll_up`` to the dated rows from ``atomize``. ``keys`` must include ``quarter``.

    An atomic row has no descendant rows in its quarter, so a region's own totals never overlap
    with rolled-up totals. Own totals make up most of the result and are aggregated within their
    partitions; only contributions to ancestors are shuffled again. The partition count scales
    with the closure size, and a shuffle hash join on the closure avoids sorting the facts.
    """
    shuffle_partitions = int(
        atomic_facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, ceil(closure.count() / PAIRS_PER_TASK))
    dated = atomic_facts.filter("quarter IS NOT NULL").repartition(
        num_partitions, "region_ons"
    )
    pairs = closure.hint("shuffle_hash")
    codes = pairs.filter("ancestor_ons = descendant_ons").selectExpr(
        "descendant_ons AS region_ons"
    )
    group_cols = ["region_ons", *keys]
    sums = [
        F.sum(name).alias(name)
        for name in atomic_facts.columns
        if name not in group_cols
    ]
    own_totals = dated.join(codes, "region_ons").groupBy(*group_cols).agg(*sums)
    return own_totals.unionByName(roll_up(dated, strict_pairs(pairs), keys))
