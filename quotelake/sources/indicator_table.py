"""A table of daily closes per ticker, with incrementally updated indicators."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.days import expand_days
from quotelake.functions.dates import day_label
from quotelake.functions.numbers import finite_or_null
from quotelake.operators.dedup import deduplicate_by_key, deduplicate_daily
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS, daily_indicators
from quotelake.operators.skew import broadcast_if_small
from quotelake.runtime.scratch import materialize
from quotelake.schemas import INDICATORS, to_ddl
from quotelake.sources.day_table import DayTable, distinct_days, in_days

_CLOSE_TYPES = {
    "ticker": "string",
    "trade_date": "date",
    "version": "bigint",
    "closing_price": "double",
}
_SCHEMA = to_ddl(
    {**_CLOSE_TYPES, **dict.fromkeys(INDICATORS, "double"), "dt": "string"}
)


def daily_closes(bars: DataFrame, order: str) -> DataFrame:
    """Return the last close per ticker and day, even if null, with ``order`` as ``version``."""
    return deduplicate_daily(
        bars.select("ticker", "date", order, "close"), order
    ).select(
        "ticker",
        "trade_date",
        F.col(order).alias("version"),
        finite_or_null("close").alias("closing_price"),
        day_label("trade_date").alias("dt"),
    )


class IndicatorTable(DayTable):
    """Daily closes and their indicators, keeping the highest ``version`` per ticker and day."""

    def __init__(
        self, spark: SparkSession, path: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS
    ):
        super().__init__(spark, path, _SCHEMA, ["ticker"])
        self.lookback_days = lookback_days

    def days_reached(self, days: Collection[str]) -> list[str]:
        """Return the days whose indicators depend on the closes of ``days``."""
        return expand_days(days, 0, self.lookback_days)

    def rebuild(self, closes: DataFrame) -> None:
        """Rebuild the table from the full history of closes."""
        self.replace_days(daily_indicators(closes, self.lookback_days))

    def upsert(self, closes: DataFrame, days: Collection[str]) -> None:
        """Merge closes of the given days, and refresh their tickers' rows within the lookback.

        Only the folders within one lookback of these days are read, only these tickers are
        recomputed, and only the days in which a row then differs are rewritten.
        """
        self.recover()
        lookback = self.lookback_days
        key_columns = ["ticker", "trade_date"]
        closes = materialize(closes.select(*_CLOSE_TYPES), "closes")
        window_rows = self.read(expand_days(days, lookback, lookback))
        existing_rows = window_rows.join(
            broadcast_if_small(closes.select("ticker").distinct()), "ticker"
        )
        latest_closes = deduplicate_by_key(
            existing_rows.select(*_CLOSE_TYPES).unionByName(closes),
            key_columns,
            "version",
        )
        rows = daily_indicators(latest_closes, lookback).withColumn(
            "dt", day_label("trade_date")
        )
        affected_rows = rows.filter(in_days(self.days_reached(days))).select(
            existing_rows.columns
        )
        changed_rows = materialize(affected_rows.subtract(existing_rows), "indicators")
        changed_keys = broadcast_if_small(changed_rows.select(key_columns))
        self.rewrite_days(
            distinct_days(changed_rows),
            lambda df: df.join(changed_keys, key_columns, "left_anti").unionByName(
                changed_rows
            ),
        )
