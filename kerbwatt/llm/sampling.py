"""Fixed-size sampling in which the number of rows shuffled does not grow with the table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, log2

# Number of log2 bins (0 to 64) for a 64-bit hash's offset from the minimum value.
_MAGNITUDES = 65


def sample_by_hash(
    df: DataFrame, size: int, hash_col: Column, tier: Column | int = 0
) -> DataFrame:
    """Return the first ``size`` rows by ``tier``, a low-cardinality integer, then ``hash_col``.

    ``hash_col`` is a 64-bit hash, with ties broken by the columns of ``df``. A plain sort and limit
    would have every task send ``size`` rows to one partition, so a histogram first finds a cutoff
    that keeps about twice that many rows in total. ``df`` is read twice and should be materialized.
    """
    tier = lit(tier)
    bin_col = tier * _MAGNITUDES + floor(log2(hash_col.cast("double") + 2.0**63 + 1))
    histogram = dict(sorted(df.groupBy(bin_col).count().collect()))
    cumulative_counts = zip(histogram, accumulate(histogram.values()))
    cutoff = next(
        (bin_idx for bin_idx, total in cumulative_counts if total >= size), None
    )
    candidates = df if cutoff is None else df.filter(bin_col <= cutoff)
    return candidates.sort(bin_col, hash_col, *df.columns).limit(size)
