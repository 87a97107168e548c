from datetime import date

import pytest
from pyspark.sql.functions import lit

from kerbwatt.functions import dates, numbers, text
from kerbwatt.functions.links import release_id
from tests.support import make_dataframe, collect_rows

CASES = {
    numbers.coerce_number: {
        "12": 12.0,
        "12.0": 12.0,
        " -1e3 ": -1000.0,
        "+.5": 0.5,
        "7.": 7.0,
        **dict.fromkeys(
            ["[x]", "1,234", "12d", "5f", "0x1p3", "NaN", "inf", "", ".", "1e", "١٢"]
        ),
    },
    text.strip_whitespace: {"\xa0a b\n": "a b", "  ": "", "a​": "a​"},
    text.strip_trailing_note: {
        "Isles [Note 3]": "Isles",
        "Isles [Note 3] ": "Isles [Note 3]",
        "Isles [Note 1] [Note 2]": "Isles [Note 1]",
        "Isles [note 3]": "Isles [note 3]",
    },
    text.strip_brackets: {
        "[a] May [b] 2023 [c]": "May  2023",
        "open [": "open [",
        "[a[b]c]": "c]",
    },
    text.strip_parentheses: {"Jul-23 (25kW+) (new)": "Jul-23"},
    text.capitalize: {
        "PLUG-IN HYBRID (DIESEL)": "Plug-in hybrid (diesel)",
        " A": " a",
        "éX": "Éx",
        "": "",
    },
    dates.shorten_month_label: {
        "Sept-23": "Sep-23",
        "Oct-23": "Oct-23",
        "Jan-2024": "Jan024",
    },
    dates.parse_short_month: {
        "Jan-68": date(2068, 1, 1),
        "jan-69": date(1969, 1, 1),
        "DEC-00": date(2000, 12, 1),
        **dict.fromkeys(["Jan024", "Jan-2", "Foo-23", "Jan-23\n", "January-23", ""]),
    },
    dates.parse_iso_month: {
        "2023-10-15": date(2023, 10, 1),
        "2023-10-15T09:30:00": date(2023, 10, 1),
        **dict.fromkeys(["2023-02-30", "2023", "Oct-23"]),
    },
    dates.parse_quarter_end: {
        "2024 Q1": date(2024, 3, 31),
        "2019 Q4": date(2019, 12, 31),
        **dict.fromkeys(["2024 Q5", "2024 q1", "2024 Q1 [Note 1]", "0000 Q1"]),
    },
    dates.guess_period: {
        "Sept 2023": date(2023, 9, 1),
        "Jan-2024 (25kW+)": date(2024, 1, 1),
        "2023-10-15": date(2023, 10, 1),
        "q3 2024": date(2024, 7, 1),
        "2024-Q3": date(2024, 7, 1),
        **dict.fromkeys(
            [
                "October 31, 2023",
                "31st Oct 2023",
                "31/10/2023",
                "1-Oct-23",
                "10/2023",
                "Oct. '23",
            ],
            date(2023, 10, 1),
        ),
        **dict.fromkeys(
            ["Latest", "Total", "2023-13", "October 31", "10/31/2023", "Octo-23"]
        ),
        **dict.fromkeys(
            ["% change since Apr-23", "Market 25", "Market-25", "Q3 2024 growth"]
        ),
    },
    release_id: {
        "https://files.example/media/r1/a.ods?x=1": "r1",
        "a.ods": None,
        "/a": "",
        "r/": "r",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    expected = {**CASES[function], None: None}
    input_df = make_dataframe(spark, "text string", [(text,) for text in expected])
    assert dict(collect_rows(input_df.select("text", function("text")))) == expected


def test_parse_long_month_requires_full_name_and_four_digit_year(spark):
    labels = [
        ("OCTOBER", "2023"),
        ("Oct", "2023"),
        ("October", "23"),
        ("October", None),
        ("May ", "2023"),
    ]
    parsed_df = make_dataframe(spark, "month string, year string", labels).select(
        dates.parse_long_month("month", "year")
    )
    assert collect_rows(parsed_df) == [(date(2023, 10, 1),)] + [(None,)] * 4


def test_round_half_even_scales_before_rounding(spark):
    rounded_cols = [
        numbers.round_half_even(lit(x), n)
        for x, n in [(19.125, 2), (1.015, 2), (0.0625, 3)]
    ]
    assert collect_rows(spark.range(1).select(*rounded_cols)) == [(19.12, 1.01, 0.062)]


def test_division_handles_zero_and_negative_denominators(spark):
    input_df = make_dataframe(
        spark, "part bigint, total bigint", [(1, 16), (1, 0), (1, -2), (None, 2)]
    )
    ratios_df = input_df.select(
        numbers.ratio("part", "total"), numbers.proportion("part", "total")
    )
    assert collect_rows(ratios_df) == [
        (0.0625, 0.062),
        (None, None),
        (None, -0.5),
        (None, None),
    ]


def test_calendar_quarters(spark):
    days_df = make_dataframe(
        spark, "day date", [(date(2023, 12, 31),), (date(2024, 2, 29),)]
    )
    first, second = collect_rows(
        days_df.select(
            dates.quarter_start("day"),
            dates.quarter_end("day"),
            dates.quarter_number("day"),
        )
    )
    assert first[:2] == (date(2023, 10, 1), date(2023, 12, 31))
    assert second == (date(2024, 1, 1), date(2024, 3, 31), first[2] + 1)
