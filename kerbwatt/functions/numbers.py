"""Numeric parsing, rounding and safe division for published statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, rint, rlike, try_divide, when

DECIMAL_LITERAL = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def coerce_number(text: Column | str) -> Column:
    """Cast a decimal literal to double, returning null for anything else, such as ``[x]``.

    A plain cast would also accept ``12d``, ``NaN`` and ``inf``.
    """
    return when(rlike(text, lit(DECIMAL_LITERAL)), call_function("double", text))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even, and scale back: 19.125 becomes 19.12.

    ``bround`` rounds the decimal representation instead, so 1.015 becomes 1.02 there but 1.01 here.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def ratio(numerator: str, denominator: str) -> Column:
    """Divide one column by another, returning null unless the denominator is positive."""
    return when(col(denominator) > 0, col(numerator) / col(denominator))


def proportion(part: str, total: str) -> Column:
    """Return ``part / total`` rounded to three decimal places, or null if the total is zero."""
    return round_half_even(try_divide(part, total), 3)


def is_finite(value: Column | str) -> Column:
    """Return whether a double is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(value) < float("inf")
