"""Clean user-entered ticker lists and build the ticker universe from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.days import SESSIONS_PER_YEAR
from quotelake.functions.numbers import finite_or_null
from quotelake.functions.text import EXCHANGE_SUFFIX, clean_symbol, is_valid_symbol
from quotelake.operators.dedup import latest_per_ticker
from quotelake.operators.skew import (
    salted_join,
    assign_range_slices,
    with_running_totals,
)

DEFAULT_BATCH_SIZE = 6


def universe(ticker_lists: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """Return the distinct valid symbols across all lists, each with its first-seen position."""
    cleaned_df = ticker_lists.withColumn("ticker", clean_symbol("ticker"))
    valid_df = cleaned_df.filter(is_valid_symbol("ticker", suffix))
    return valid_df.groupBy("ticker").agg(F.min("pos").alias("first_pos"))


def sanitize_tickers(
    ticker_lists: DataFrame, suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """Return the ticker universe with ``place``, a 1-based row number in first-seen order."""
    sliced_df = assign_range_slices(universe(ticker_lists, suffix), [], ["first_pos"])
    numbered_df = with_running_totals(sliced_df, [], ["first_pos"], {"place": F.lit(1)})
    return numbered_df.select("ticker", "first_pos", "place")


def download_batches(
    tickers: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Split the numbered ticker universe into batches for vendor download requests."""
    if batch_size < 1:
        raise ValueError("a batch must hold at least one ticker")
    sorted_entries = F.sort_array(F.collect_list(F.struct("place", "ticker")))
    batch_no = F.expr(f"(place - 1) div {batch_size} + 1 AS batch_no")
    return tickers.groupBy(batch_no).agg(sorted_entries["ticker"].alias("tickers"))


def list_members(ticker_lists: DataFrame) -> DataFrame:
    """Return the distinct cleaned tickers in each list, including invalid symbols."""
    entries = ticker_lists.filter("ticker IS NOT NULL")
    return entries.select("list_id", clean_symbol("ticker").alias("ticker")).distinct()


def join_members(members: DataFrame, ticker_data: DataFrame) -> DataFrame:
    """Join list members to per-ticker data, assuming about a year of trading sessions each.

    The join is salted because a benchmark fund can appear in every list and skew the join key.
    """
    return salted_join(
        members, ticker_data, ["ticker"], ["list_id"], weight=SESSIONS_PER_YEAR
    )


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers in ``df``."""
    return df.select("ticker").dropna().distinct()


def restrict_to_tickers(
    df: DataFrame, tickers: DataFrame, salt_col: str | None = None
) -> DataFrame:
    """Filter to rows whose ticker appears in ``tickers``. Null tickers never match.

    If duplicates could skew a ticker, pass a row ID column as ``salt_col`` to salt the join.
    """
    if salt_col:
        return salted_join(df, tickers, ["ticker"], [salt_col], "left_semi")
    return df.join(tickers, "ticker", "left_semi")


def ticker_freshness(ticker_lists: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return each universe ticker's latest close and its lag in days behind the latest raw date."""
    max_date = raw_df.agg(F.to_date(F.max("date"))).scalar()
    latest_quotes = latest_per_ticker(
        raw_df.select("ticker", "date", "quote_id", "close"), "quote_id"
    )
    return (
        universe(ticker_lists)
        .join(latest_quotes, "ticker", "left")
        .select(
            "ticker",
            F.to_date("date").alias("trade_date"),
            finite_or_null("close").alias("close"),
        )
        .withColumn("days_behind", F.datediff(max_date, "trade_date"))
    )
