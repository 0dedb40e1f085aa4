"""Tests for column expressions and name normalization."""

import math
import sys
from datetime import date
from urllib.parse import unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.days import expand_days
from quotelake.functions.dates import days_between, parse_day
from quotelake.functions.numbers import clip, finite_or_null, percent_change
from quotelake.functions.text import (
    clean_symbol,
    day_file_pattern,
    extract_day_from_key,
    snake_case,
    url_decode,
)


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("Adj Close", "adj_close"),
        ("tradeDate", "trade_date"),
        ("Trade-Date", "trade_date"),
        ("HTTPCode", "http_code"),
        ("closeUSD", "close_usd"),
        ("ma7Close", "ma7_close"),
        ("P.E-ratio", "p_e_ratio"),
        (" VOLUME ", "volume"),
        ("__index__", "_index_"),
        ("AbCdEf", "ab_cd_ef"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


@given(st.text("aB9 ._-É"))
def test_snake_case_is_idempotent(name):
    assert snake_case(snake_case(name)) == snake_case(name)


def test_clean_symbol_trims_all_unicode_whitespace(spark):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    raw_symbols = [f"{space}aç i{space}ß.sa{space * 2}" for space in spaces] + [
        "\u200ba.sa"
    ]
    assert evaluate(spark, clean_symbol("value"), raw_symbols) == [
        symbol.strip().upper() for symbol in raw_symbols
    ]


_ESCAPES = st.sampled_from("% + a é / 4 %zz %2B %25 %C3 %a9 %ED %A0 %F0 %9F".split())


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.lists(_ESCAPES, max_size=8).map("".join), min_size=100, max_size=100)
)
def test_url_decode_matches_unquote_plus(spark, keys):
    assert evaluate(spark, url_decode("value"), keys) == list(map(unquote_plus, keys))


def test_parse_day_accepts_only_strict_iso_dates(spark):
    invalid_dates = [
        "2026-02-30",
        "2026-3-4",
        " 2026-03-04",
        "2026-03-04\n",
        "0000-01-01",
        "٢٠٢٦-03-04",
    ]
    assert evaluate(spark, parse_day("value"), ["2024-02-29", *invalid_dates]) == [
        date(2024, 2, 29),
        *[None] * len(invalid_dates),
    ]


def test_days_between_returns_null_for_reversed_range(spark):
    days = days_between("value", F.lit(date(2026, 3, 9)))
    assert evaluate(spark, days, [date(2026, 3, 8), date(2026, 3, 10)], "date") == [
        [date(2026, 3, 8), date(2026, 3, 9)],
        None,
    ]


def test_expand_days_clamps_to_min_and_max_dates():
    assert expand_days(["0001-01-01", "9999-12-31"], 1, 1) == [
        "0001-01-01",
        "0001-01-02",
        "9999-12-30",
        "9999-12-31",
    ]


@pytest.mark.parametrize(
    ("pattern", "matching"),
    [
        (day_file_pattern(), [0]),
        (day_file_pattern(nested=True), [0, 1]),
        (day_file_pattern(file_name="part-*.parquet"), [2]),
        (day_file_pattern(prefix="old/raw/"), [3]),
    ],
)
def test_extracts_day_only_from_matching_keys(spark, pattern, matching):
    keys = [
        "raw/dt=2026-13-45/quotes.parquet",
        "raw/a/b/dt=2026-13-45/quotes.parquet",
        "raw/dt=2026-13-45/part-0.c000.parquet",
        "old/raw/dt=2026-13-45/quotes.parquet",
        "raw/xdt=2026-13-45/quotes.parquet",
        "raw/dt=2026-13-45/quotes.parquet\n",
        "raw/dt=2026-13-45/quotesxparquet",
    ]
    expected = ["2026-13-45" if i in matching else None for i in range(len(keys))]
    assert evaluate(spark, extract_day_from_key("value", pattern), keys) == expected


def test_numeric_functions_handle_null_zero_and_non_finite_values(spark):
    values = [math.nan, math.inf, -math.inf, None, 0.0, -4.0]
    assert evaluate(spark, finite_or_null("value"), values, "double") == [None] * 4 + [
        0,
        -4,
    ]
    assert evaluate(spark, clip("value", 3), values[3:], "double") == [None, 0, -3]
    change = percent_change(F.lit(2.0), "value")
    assert evaluate(spark, change, values[3:], "double") == [None, None, -150]
