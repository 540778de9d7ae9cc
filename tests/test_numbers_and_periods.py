"""Tests for number parsing, date parsing and calendar functions."""

from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.functions import numbers, periods
from tests.brute_force import formats
from tests.support import assert_maps, evaluate

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def test_rewrite_numbers_converts_local_format_to_dot_decimals(spark):
    unchanged = ["1.2345", "ñ1.234", "1.234²", "12.34", "-", ""]
    cases = {
        "1.234,56": "1234.56",
        "12345,67": "12345.67",
        "0.125": "0125",
        "-1.234,5 y 12%": "-1234.5 y 12%",
    }
    assert_maps(
        spark,
        numbers.rewrite_numbers,
        cases | dict(zip(unchanged, unchanged)) | {None: None},
    )


def test_local_number(spark):
    cases = {
        "-1.234,5": -1234.5,
        "12.345": 12345,
        "0.125": 125,
        "12.34": 12.34,
        "1.234.56": 1234.56,
        " 7,5\r": 7.5,
    }
    assert_maps(
        spark,
        numbers.local_number,
        cases | dict.fromkeys(["-", "Ley 19.728", "1,5e3", "9" * 400, "", None]),
    )


def test_plain_number_is_stricter_than_cast(spark):
    invalid = dict.fromkeys(
        ["1d", "1f", "NaN", "Infinity", "1e400", "0x10", "1,5", "-", ".", "٣"]
    )
    assert_maps(
        spark, numbers.plain_number, {" +1.5e2\n": 150, "-.5": -0.5, "2.": 2} | invalid
    )


def test_comma_decimal_number_treats_all_dots_as_thousands_separators(spark):
    assert_maps(
        spark,
        numbers.comma_decimal_number,
        {"12.34": 1234, "1.234,5": 1234.5, "1,2,3": None},
    )


def test_long_inputs_do_not_cause_stack_overflow(spark):
    long_number = "1" + ".000" * 100_000
    long_text = "palabra <x " * 100_000
    assert evaluate(spark, numbers.rewrite_numbers, [long_number, long_text]) == [
        long_number.replace(".", ""),
        long_text,
    ]


@hypothesis_settings
@given(st.lists(st.text("0123456789..,,-e ñ٣_", max_size=12), min_size=100))
def test_number_parsing_matches_reference_on_arbitrary_text(spark, texts):
    actual = evaluate(
        spark,
        lambda text: F.struct(
            numbers.rewrite_numbers(text), numbers.local_number(text)
        ),
        texts,
    )
    assert actual == [
        (formats.rewritten(text), formats.local_number(text)) for text in texts
    ]


def test_local_number_matches_reference_for_all_digit_and_separator_combinations(spark):
    digits = ["", "1", "234", "5678"]
    seps = [".", ",", "e+"]
    texts = [
        "".join(parts)
        for parts in product(
            ["", " -"], digits, seps, digits, seps, digits, seps, digits
        )
    ]
    texts += [text.rstrip(".,e+") for text in texts]
    assert evaluate(spark, numbers.local_number, texts) == list(
        map(formats.local_number, texts)
    )


@hypothesis_settings
@given(st.lists(st.integers(-(10**14), 10**14), min_size=50))
def test_formatted_amounts_round_trip(spark, cents):
    formatted = [
        f"{amount / 100:,.2f}".translate(str.maketrans(",.", ".,")) for amount in cents
    ]
    assert evaluate(spark, numbers.local_number, formatted) == [
        amount / 100 for amount in cents
    ]


def test_validates_periods_and_detects_quarter_ends(spark):
    invalid = dict.fromkeys(
        ["2024-3", "2024", "202413", "202400", "099903", "202403\n", "٢٠٢٤٠٣"], False
    )
    assert_maps(spark, periods.is_period, {"202403": True, "202404": True} | invalid)
    assert_maps(
        spark, periods.closes_quarter, {"202403": True, "202404": False} | invalid
    )


def test_date_parsers_accept_only_valid_dates(spark):
    leap_day = date(2024, 2, 29)
    invalid = dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-29",
            "2024-02-29 (p)",
            "2024-02-29T00:00:00",
            "0000-01-01",
            None,
        ]
    )
    valid = dict.fromkeys(
        [" 2024-02-29 ", "\t2024-02-29\r\n", "2024-02-29 23:59:59"], leap_day
    )
    assert_maps(spark, periods.sheet_date, valid | invalid)
    assert_maps(
        spark,
        periods.compact_date,
        {"20240229": leap_day, "20230229": None, "2024-02-29": None, "2024": None},
    )


def test_generates_calendar_sequences(spark):
    quarters = ["202403", "202406", "202409", "202412"]
    assert_maps(
        spark,
        lambda year: periods.periods_of_year(year, periods.QUARTER_END_MONTHS),
        {2024: quarters},
        "int",
    )
    assert_maps(
        spark,
        periods.periods_of_year,
        {2024: [str(period) for period in range(202401, 202413)]},
        "int",
    )
    assert_maps(
        spark,
        lambda year: F.size(periods.weekdays_of_year(year)),
        {2023: 260, 2024: 262},
        "int",
    )
    ranges = {
        "202402": ["202311", "202312", "202401", "202402"],
        "202311": ["202311"],
        "202310": None,
    }
    assert_maps(
        spark,
        lambda end_period: periods.periods_between(F.lit("202311"), end_period),
        ranges,
    )


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        ({}, ["202312", "2024", "202402", "20240215", "20251231", "202601"]),
        ({"period": "202402"}, ["202402", "20240215"]),
        ({"years": 2024}, ["2024", "202402", "20240215"]),
        ({"years": (2024, 2025)}, ["2024", "202402", "20240215", "20251231"]),
    ],
)
def test_period_filter_matches_years_months_and_days(spark, scope, expected):
    texts = ["202312", "2024", "202402", "20240215", "20251231", "202601"]
    df = spark.createDataFrame(texts, "string").toDF("period")
    assert [
        row.period for row in df.filter(periods.build_period_filter(**scope)).collect()
    ] == expected


@pytest.mark.parametrize(
    "scope",
    [
        {"period": "2024-1"},
        {"years": ("x", 2024)},
        {"years": (2025, 2024)},
        {"years": (2023, 2024, 2025)},
        {"period": "2024", "years": (2024, 2024)},
    ],
)
def test_period_filter_rejects_invalid_arguments(scope):
    with pytest.raises(ValueError):
        periods.build_period_filter(**scope)
