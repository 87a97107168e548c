"""Period label parsing and calendar quarter helpers. Unparseable labels return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    last_day,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    to_date,
    trim,
    trunc,
    try_to_date,
)

SHORT_MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
LONG_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
YEAR = "(?!0000)[0-9]{4}"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_TIME = "(?:[T ][0-9]{2}:[0-9:.]+Z?)?"


def _full_match(text: Column | str, pattern: str) -> Column:
    return regexp_substr(text, lit(rf"\A(?:{pattern})\z"))


def parse_short_month(label: Column | str) -> Column:
    """Parse ``Oct-23`` (case-insensitive) as 2023-10-01. Years 69-99 map to 1969-1999."""
    matched = regexp_extract(label, rf"\A(?i:{SHORT_MONTHS})-[0-9]{{2}}\z", 0)
    expanded_1900s = regexp_replace(matched, "-(69|[7-9][0-9])", " 19$1")
    return try_to_date(regexp_replace(expanded_1900s, "-", " 20"), "MMM yyyy")


def parse_long_month(month: Column | str, year: Column | str) -> Column:
    """Parse a full English month name (case-insensitive) and year as the first of the month."""
    label = concat(month, lit(" "), year)
    return to_date(_full_match(label, f"(?i:{LONG_MONTHS}) {YEAR}"), "MMMM yyyy")


def parse_iso_month(text: Column | str) -> Column:
    """Parse an ISO date or timestamp and truncate it to the first of the month."""
    iso_date = regexp_substr(text, lit(rf"\A{YEAR}-[0-9]{{2}}-[0-9]{{2}}"))
    return trunc(iso_date.try_cast("date"), "month")


def parse_quarter_end(label: Column | str) -> Column:
    """Parse ``2024 Q3`` as 2024-09-30."""
    parts = split(_full_match(label, f"{YEAR} Q[1-4]"), " Q").cast("array<int>")
    return last_day(make_date(parts[0], parts[1] * 3, lit(1)))


def guess_period(label: Column | str) -> Column:
    """Parse a free-form period label as the first of its month. The whole label must match.

    Accepts ``Sept 2023``, ``Jan-24 (25kW+)``, ``October 31, 2023``, ``31/10/2023``, ``2023-10``,
    ``Q3 2024`` and ``2024-Q3``. Returns null for ``% change since Apr-23``, and for
    ``October 31``, where the number could be either a day or a year.
    """
    cleaned = trim(regexp_replace(label, r"(?U)(?:\([^)]*\)|\s)+", " "))
    month_pattern = (
        f"(?=(?:{LONG_MONTHS}|sept|{SHORT_MONTHS})(?![a-z]))([a-z]{{3}})[a-z]*\\.?"
    )
    day_pattern = f"{_DAY}(?:st|nd|rd|th)?"

    def reformat(pattern: str, replacement: str) -> Column:
        anchored = rf"(?i)\A(?:{pattern})\z"
        return regexp_replace(
            regexp_substr(cleaned, lit(anchored)), anchored, replacement
        )

    named_month = reformat(
        f"(?:{day_pattern}[ -])?{month_pattern}(?: {day_pattern})?,?[ /-]+({YEAR})",
        "$1 $2",
    )
    numeric_month = reformat(f"(?:{_DAY}[/.-])?0?([1-9]|1[0-2])[/.-]({YEAR})", "$1 $2")
    quarter = reformat(f"({YEAR})[ /-]*Q([1-4])|Q([1-4])[ /-]*({YEAR})", "$1$4 Q$2$3")
    return coalesce(
        try_to_date(named_month, "MMM yyyy"),
        parse_short_month(
            reformat(
                f"(?:{day_pattern}[ -])?{month_pattern} ?['/-] ?([0-9]{{2}})", "$1-$2"
            )
        ),
        try_to_date(numeric_month, "M yyyy"),
        parse_iso_month(reformat(f"({YEAR}-[0-9]{{2}})(?:-{_DAY}{_TIME})?", "$1-01")),
        quarter_start(parse_quarter_end(quarter)),
    )


def shorten_month_label(label: Column | str) -> Column:
    """Shorten a label to its first and last three characters: ``July-23`` becomes ``Jul-23``."""
    return regexp_replace(label, r"(?s)\A(.{3}).+(.{3})\z", "$1$2")


def quarter_start(date_col: Column | str) -> Column:
    """Return the first day of a date's calendar quarter."""
    return trunc(date_col, "quarter")


def quarter_end(date_col: Column | str) -> Column:
    """Return the last day of a date's calendar quarter."""
    return last_day(add_months(quarter_start(date_col), 2))


def quarter_number(date_col: Column | str) -> Column:
    """Return a sequential quarter index, for computing differences in quarters."""
    return F.year(date_col) * 4 + F.quarter(date_col)
