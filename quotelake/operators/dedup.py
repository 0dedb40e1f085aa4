"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import quoted

# Rows with a null ticker or date cannot be assigned to any time series.
HAS_KEY = "ticker IS NOT NULL AND date IS NOT NULL"


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Keep the row with the highest ``order`` per key; tied rows must be exact duplicates.

    Uses an aggregation rather than a window so that duplicates are dropped before the shuffle,
    even for skewed keys. All values come from the selected row, including nulls.
    """
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    if len(order) == 1:
        # Per-column aggregates allow hash aggregation of numeric types, and column pruning.
        aggregates = (
            F.expr(f"max_by({name}, {order[0]}) AS {name}") for name in value_columns
        )
        return df.groupBy(*keys).agg(*aggregates)
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")


def deduplicate_bars(df: DataFrame, order: str) -> DataFrame:
    """Keep the last row to arrive for each ticker and timestamp."""
    return deduplicate_by_key(df.filter(HAS_KEY), ["ticker", "date"], order)


def deduplicate_daily(df: DataFrame, order: str) -> DataFrame:
    """Add ``trade_date`` and keep the last row to arrive for each ticker and trade date."""
    with_trade_date = df.filter(HAS_KEY).withColumn("trade_date", F.to_date("date"))
    return deduplicate_by_key(with_trade_date, ["ticker", "trade_date"], order)


def latest_per_ticker(df: DataFrame, order: str) -> DataFrame:
    """Return each ticker's latest row by date, so that a run on a holiday still finds a session."""
    return deduplicate_by_key(df.filter(HAS_KEY), ["ticker"], "date", order)
