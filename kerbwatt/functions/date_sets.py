"""Sets of dates encoded as 64-bit bitmasks.

A block covers the same day of the month across 64 consecutive months, with one bit per date.
Any date can be encoded, and five years of quarterly dates take one or two rows instead of twenty.
This makes it much cheaper to propagate each region's date coverage through the hierarchy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit


def date_block(date_col: str) -> Column:
    """Return the block id for the date in ``date_col``."""
    return expr(
        f"int((year({date_col}) * 12 + month({date_col})) DIV 64) * 32 + day({date_col})"
    )


def date_bit(date_col: str) -> Column:
    """Return the single-bit mask for a date. Use ``bit_or`` to combine masks within a block."""
    return expr(f"shiftleft(1L, (year({date_col}) * 12 + month({date_col})) % 64)")


def contains_date(bitmask_col: str, date_col: str) -> Column:
    """Return whether a date is set in its block's bitmask. A null bitmask is treated as empty."""
    return coalesce(col(bitmask_col).bitwiseAND(date_bit(date_col)) != 0, lit(False))
