"""Clean daily bars and returns, the input to all analytics and models.

Rows are deduplicated with an aggregation before any window function runs. That leaves at most one
row per ticker and day, so window partition size is bounded by the number of days regardless of
skew in the raw layer.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.numbers import percent_change
from quotelake.operators.dedup import deduplicate_daily
from quotelake.operators.normalize import cast_measures
from quotelake.schemas import MEASURES

# A price change across a longer gap does not count as a daily return.
MAX_RETURN_GAP_DAYS = 7


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def deduplicate_raw_quotes(raw: DataFrame, order_col: str = "quote_id") -> DataFrame:
    """Return the latest raw row per ticker and day, with non-finite measures set to null."""
    latest = deduplicate_daily(
        raw.select("ticker", "date", order_col, *MEASURES), order_col
    )
    return cast_measures(latest.drop("date", order_col))


def daily_bars(raw: DataFrame, order_col: str = "quote_id") -> DataFrame:
    """Return the latest row per ticker and day, provided its close is positive and finite."""
    return deduplicate_raw_quotes(raw, order_col).filter("close > 0")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` and ``return_pct``. Both are null after a gap of more than a week."""
    window = ticker_date_window()
    within_max_gap = (
        F.datediff("trade_date", F.lag("trade_date").over(window))
        <= MAX_RETURN_GAP_DAYS
    )
    lagged = bars.withColumn(
        "prev_close", F.when(within_max_gap, F.lag("close").over(window))
    )
    return lagged.withColumn("return_pct", percent_change("close", "prev_close"))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns, dropping bars with a null ``return_pct``."""
    return with_returns(bars).filter("return_pct IS NOT NULL")
