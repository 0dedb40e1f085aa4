"""Test normalization of quote column names and types to a common schema."""

from datetime import date

import pytest

from quotelake.errors import SchemaError
from quotelake.operators import normalize
from tests.builders import collect_sorted_tuples


def one_row(spark, *exprs):
    return spark.range(1).selectExpr(*exprs)


def test_names_and_types_are_normalized(spark):
    df = one_row(
        spark,
        "'A' AS Ticker",
        "'2026-03-11' AS tradeDate",
        "'12.5' AS Close",
        "'n/a' AS Open",
    )
    columns = [
        "trade_date",
        "dt",
        "day",
        "closing_price",
        "opening_price",
        "high",
        "volume",
    ]
    assert collect_sorted_tuples(normalize.normalize_quotes(df), *columns) == [
        (date(2026, 3, 11), "2026-03-11", 11, 12.5, None, None, None)
    ]


def test_prefers_trade_date_over_date_and_preserves_existing_dt(spark):
    df = one_row(
        spark,
        "DATE '2026-03-11' AS trade_date",
        "DATE '2020-01-01' AS date",
        "DATE '2026-03-10' AS dt",
        "1 AS day",
    )
    assert collect_sorted_tuples(
        normalize.normalize_dates(df), "trade_date", "dt", "day"
    ) == [(date(2026, 3, 11), "2026-03-10", 11)]


@pytest.mark.parametrize(
    ("names", "message"),
    [
        (["ticker", "date", "close", "Adj Close", "adj_close"], "colliding.*adj_close"),
        (["ticker", "date", "close", "closingPrice"], "colliding.*closing_price"),
        (["date", "close"], "missing.*ticker"),
        (["ticker", "close"], "missing.*date"),
        (["ticker", "date"], "missing.*closing_price"),
    ],
)
def test_colliding_or_missing_columns_raise_schema_error(spark, names, message):
    with pytest.raises(SchemaError, match=message):
        normalize.normalize_quotes(
            one_row(spark, *(f"'x' AS `{name}`" for name in names))
        )


@pytest.mark.parametrize(
    "step",
    [
        normalize.snake_case_columns,
        normalize.rename_price_columns,
        normalize.normalize_dates,
    ],
)
def test_each_step_validates_its_input_columns(spark, step):
    with pytest.raises(SchemaError):
        step(one_row(spark, "1 AS close", "1 AS closing_price", "1 AS closingPrice"))


def test_partition_date_of_timestamp_uses_given_time_zone(spark):
    df = one_row(spark, "TIMESTAMP '2026-03-11 03:00:00Z' AS date")
    assert collect_sorted_tuples(normalize.add_partition_columns(df), "dt") == [
        ("2026-03-10",)
    ]
    for step in (normalize.add_partition_columns, normalize.normalize_dates):
        assert collect_sorted_tuples(step(df, "America/Sao_Paulo"), "dt") == [
            ("2026-03-11",)
        ]


def test_known_columns_come_first(spark):
    df = one_row(spark, "1 AS `z.z`", "1 AS dt", "1 AS extra", "1 AS ticker")
    assert normalize.order_columns(df).columns == ["ticker", "dt", "z.z", "extra"]
