"""Sheet layouts for charger and vehicle workbooks. Header rows are 1-based physical row numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from kerbwatt.functions.dates import (
    parse_iso_month,
    parse_long_month,
    parse_quarter_end,
    parse_short_month,
    shorten_month_label,
)
from kerbwatt.functions.text import (
    strip_brackets,
    strip_parentheses,
    strip_trailing_note,
)
from kerbwatt.operators.sheets import PeriodColumns, PeriodRows

# Substrings that identify a link or path as a charger or vehicle workbook.
CHARGER_WORKBOOK = "evci9001_"
VEHICLE_WORKBOOK = "veh0142.ods"
WORKBOOK_MARKERS = {"chargers": CHARGER_WORKBOOK, "vehicles": VEHICLE_WORKBOOK}

REGION_HEADERS = {
    "region_ons": "Local authority / region code",
    "region_name": "Local authority / region name",
}


def is_workbook(link: Column) -> Column:
    """Check whether a link or path refers to a charger or vehicle workbook."""
    return link.contains(CHARGER_WORKBOOK) | link.contains(VEHICLE_WORKBOOK)


def _parse_month_with_note(header: Column, _is_date: Column) -> Column:
    """Parse a month header such as ``Oct-23 [Note 2]``."""
    return parse_short_month(strip_trailing_note(header))


def _parse_month_with_speed(header: Column, _is_date: Column) -> Column:
    """Parse a month header such as ``July-23 (25kW+) [Note 4]``."""
    return parse_short_month(
        shorten_month_label(strip_parentheses(strip_trailing_note(header)))
    )


def _parse_date_or_month(header: Column, is_date: Column) -> Column:
    """Parse a date cell or a text header such as ``Jan-24 [Note 2]``."""
    month_from_text = parse_short_month(strip_brackets(header))
    return when(is_date, parse_iso_month(header)).otherwise(month_from_text)


ALL_CHARGERS = PeriodColumns(
    workbook=CHARGER_WORKBOOK,
    sheet="1a",
    header_row=3,
    labels=REGION_HEADERS,
    period=_parse_month_with_note,
)
FAST_CHARGERS = PeriodColumns(
    workbook=CHARGER_WORKBOOK,
    sheet="1b",
    header_row=3,
    labels=REGION_HEADERS,
    period=_parse_month_with_speed,
)
ALL_RATES = PeriodColumns(
    workbook=CHARGER_WORKBOOK,
    sheet="2a",
    header_row=3,
    labels={**REGION_HEADERS, "region_ons": "Local authority / region code [Note 5]"},
    period=_parse_month_with_note,
)
FAST_RATES = PeriodColumns(
    workbook=CHARGER_WORKBOOK,
    sheet="2b",
    header_row=3,
    labels=REGION_HEADERS,
    period=_parse_month_with_speed,
)
SPEEDS = PeriodRows(
    workbook=CHARGER_WORKBOOK,
    sheet="4",
    header_row=4,
    labels={"year": "Year [Note 1]", "month": "Month"},
    label_columns=range(1, 3),
    min_columns=6,
    skip_rows=7,
    period=lambda month, year: parse_long_month(
        strip_brackets(month), strip_brackets(year)
    ),
)
LOCATIONS = PeriodRows(
    workbook=CHARGER_WORKBOOK,
    sheet="5",
    header_row=4,
    labels={"month": "Month"},
    label_columns=range(2, 3),
    min_columns=7,
    period=lambda month, year: parse_long_month(strip_brackets(month), year),
)
URBAN_RURAL = PeriodColumns(
    workbook=CHARGER_WORKBOOK,
    sheet="6a",
    header_row=4,
    labels={"area_type": "Rural urban classification"},
    clean_header=strip_brackets,
    period=_parse_date_or_month,
)
VEHICLES = PeriodColumns(
    workbook=VEHICLE_WORKBOOK,
    sheet="VEH0142",
    header_row=5,
    labels={
        "units": "Units",
        "body_type": "BodyType",
        "fuel_type": "Fuel",
        "keepership": "Keepership",
        "sort_order": "ONS Sort",
        "region_ons": "ONS Code",
        "region_name": "ONS Geography",
    },
    label_columns=range(1, 8),
    period=lambda header, _is_date: parse_quarter_end(header),
)

LAYOUTS = (
    ALL_CHARGERS,
    FAST_CHARGERS,
    ALL_RATES,
    FAST_RATES,
    SPEEDS,
    LOCATIONS,
    URBAN_RURAL,
    VEHICLES,
)
