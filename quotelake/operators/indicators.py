"""Previous close, daily return and the seven-row moving average.

A row's *window frame* is the row and up to six preceding rows dated on or after its ``horizon``,
the lookback cutoff date. The lookback is measured in calendar days, so the default of seven covers
at most six weekday sessions. ``lookback_sensitivity`` shows the effect of a longer lookback.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numbers import percent_change
from quotelake.operators.skew import SLICE, slice_skewed_groups, with_lags

FRAME_ROWS = 7
MIN_LOOKBACK_DAYS = 7
DEFAULT_LOOKBACK_DAYS = 7

_LAG_COLUMNS = ("trade_date", "closing_price")
_LAG_OFFSETS = range(FRAME_ROWS - 1, 0, -1)


def check_lookback(lookback_days: int) -> None:
    """Raise ``ValueError`` if the lookback is shorter than the moving average window."""
    if lookback_days < MIN_LOOKBACK_DAYS:
        raise ValueError(f"the lookback must be at least {MIN_LOOKBACK_DAYS} days")


def with_lagged_closes(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add lag columns for the trade date and close of the six preceding rows.

    ``order`` sorts rows within a day. Without it, each key must have at most one row per day, which
    bounds the partition size. With it, a series can be any length, so skewed keys are sliced.
    The result then has a ``SLICE`` column, which is null for keys that are not skewed.
    """
    full_order = ["trade_date", *order]
    if order:
        df = slice_skewed_groups(df, keys, full_order)
    return with_lags(df, keys, full_order, _LAG_COLUMNS, FRAME_ROWS - 1)


def add_indicators(df: DataFrame) -> DataFrame:
    """Replace the lag columns and ``horizon`` with the three indicators and ``frame_rows``.

    A null close is excluded from the average, but is still used as the next row's previous close.
    """
    in_frame_conditions = [f"trade_date_{lag} >= horizon" for lag in _LAG_OFFSETS]
    lagged_closes = [
        f"if({condition}, closing_price_{lag}, NULL)"
        for condition, lag in zip(in_frame_conditions, _LAG_OFFSETS)
    ]
    closes = [*lagged_closes, "closing_price"]
    close_sum = " + ".join(f"coalesce({close}, 0)" for close in closes)
    non_null_count = " + ".join(f"int({close} IS NOT NULL)" for close in closes)
    prev_close = F.expr(lagged_closes[-1])
    return df.withColumns(
        {
            "prev_close": prev_close,
            "daily_return_pct": percent_change("closing_price", prev_close),
            "ma7_close": F.expr(f"try_divide({close_sum}, {non_null_count})"),
            "frame_rows": F.expr(
                " + ".join(
                    [
                        "1",
                        *(
                            f"if({condition}, 1, 0)"
                            for condition in in_frame_conditions
                        ),
                    ]
                )
            ),
        }
    ).drop(
        "horizon", *(f"{name}_{lag}" for name in _LAG_COLUMNS for lag in _LAG_OFFSETS)
    )


def daily_indicators(
    closes: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add the indicators, measuring each row's lookback from its own ``trade_date``.

    ``order`` is required only if a ticker can have multiple rows per day.
    """
    check_lookback(lookback_days)
    lagged = with_lagged_closes(closes, ["ticker"], order)
    with_horizon = lagged.withColumn("horizon", F.date_sub("trade_date", lookback_days))
    return add_indicators(with_horizon).drop("frame_rows", SLICE)


def lookback_sensitivity(
    quotes: DataFrame, lookbacks: Sequence[int] = (7, 10, 14)
) -> DataFrame:
    """Report window completeness and mean ``ma7_close`` of normalized quotes per day and lookback."""
    closes = quotes.select("ticker", "trade_date", "quote_id", "closing_price")
    lagged = with_lagged_closes(
        closes.dropna(subset=["ticker", "trade_date"]), ["ticker"], ["quote_id"]
    )
    with_horizon = lagged.withColumn(
        "lookback_days", F.explode(F.lit(list(lookbacks)))
    ).withColumn("horizon", F.date_sub("trade_date", "lookback_days"))
    return (
        add_indicators(with_horizon)
        .groupBy("trade_date", "lookback_days")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(frame_rows = 1) AS no_previous"),
            F.expr(f"count_if(frame_rows = {FRAME_ROWS}) AS full_frames"),
            F.avg("ma7_close").alias("mean_ma7"),
        )
    )
