"""String cleaning for labels in published spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    substr,
    substring,
    trim,
    upper,
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` leaves non-breaking spaces and newlines."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def strip_trailing_note(text: Column | str) -> Column:
    """Remove one marker such as ``[Note 3]`` from the very end, before stripping whitespace."""
    return strip_whitespace(regexp_replace(text, r"\[Note [0-9]+\]\z", ""))


def strip_brackets(text: Column | str) -> Column:
    """Remove every ``[...]`` group, then strip surrounding whitespace."""
    return strip_whitespace(regexp_replace(text, r"\[[^\]\n]*+\]", ""))


def strip_parentheses(text: Column | str) -> Column:
    """Remove every ``(...)`` group, then strip surrounding whitespace."""
    return strip_whitespace(regexp_replace(text, r"\([^)\n]*+\)", ""))


def capitalize(text: Column | str) -> Column:
    """Uppercase only the first character and lowercase the rest, unlike per-word ``initcap``."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text so that comparisons ignore padding and case."""
    return lower(trim(text))
