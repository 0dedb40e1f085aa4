"""Per-ticker time series metrics. Each takes daily bars and needs a single shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.bars import daily_returns, ticker_date_window, with_returns
from quotelake.days import SESSIONS_PER_YEAR
from quotelake.functions.numbers import percent_change
from quotelake.operators.indicators import daily_indicators
from quotelake.runtime.session import shuffle_tasks

# Relative tolerance for floating-point error when comparing a close with its moving average.
_SIDE_TOLERANCE = 1e-9


def period_bars(bars: DataFrame) -> DataFrame:
    """Resample to weekly and monthly bars. Weeks start on Monday and null values are ignored."""
    periods = bars.selectExpr(
        "*",
        "stack(2, 'week', trunc(trade_date, 'week'), 'month', trunc(trade_date, 'month'))"
        " AS (period, period_start)",
    )
    return periods.groupBy("ticker", "period", "period_start").agg(
        F.expr("min_by(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("sessions"),
    )


def trailing_returns(
    bars: DataFrame, horizons: Sequence[int] = (7, 30, 90, 365)
) -> DataFrame:
    """For each horizon of N days, compute returns from the latest close at least N days earlier."""
    day_window = Window.partitionBy("ticker").orderBy("day")

    def trailing_return(days: int) -> Column:
        base_close = F.last("close").over(
            day_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return percent_change("close", base_close).alias(f"return_{days}d")

    with_epoch_day = bars.withColumn("day", F.unix_date("trade_date"))
    return with_epoch_day.select(
        "ticker", "trade_date", *map(trailing_return, horizons)
    )


def rolling_volatility(bars: DataFrame, sessions: int = 20) -> DataFrame:
    """Compute the annualized sample standard deviation of each ticker's last ``sessions`` returns.

    Rows without a full window are dropped.
    """
    stddev = F.stddev_samp("return_pct").over(
        ticker_date_window().rowsBetween(1 - sessions, 0)
    )
    return (
        daily_returns(bars)
        .withColumns(
            {
                "volatility_pct": stddev * math.sqrt(SESSIONS_PER_YEAR),
                "seen": F.row_number().over(ticker_date_window()),
            }
        )
        .filter(F.col("seen") >= sessions)
        .select("ticker", "trade_date", "volatility_pct")
    )


def ma7_crossovers(bars: DataFrame) -> DataFrame:
    """Return the bars where the close crosses above or below its moving average."""
    with_side = (
        daily_indicators(bars.withColumn("closing_price", F.col("close")))
        .filter(f"abs(close - ma7_close) > {_SIDE_TOLERANCE} * ma7_close")
        .withColumn("side", F.expr("if(close > ma7_close, 'above', 'below')"))
    )
    return (
        with_side.withColumn("side_before", F.lag("side").over(ticker_date_window()))
        .filter("side <> side_before")
        .select("ticker", "trade_date", "side", "close", "ma7_close")
    )


def backtest_trend_rule(bars: DataFrame, trade_cost: float = 0.001) -> DataFrame:
    """Backtest holding a ticker only after a close above its moving average, versus buy-and-hold.

    ``bars`` has one row per ticker and day; only rows with a positive adjusted close are used.
    Signals are executed on the next bar, and each trade costs the fraction ``trade_cost`` of
    equity. There is no look-ahead: no row depends on a later one.
    """
    prices = bars.filter("adj_close > 0").selectExpr(
        "ticker", "trade_date", "adj_close AS price"
    )
    price = F.col("price")
    window = ticker_date_window()
    signal = price > (1 + _SIDE_TOLERANCE) * F.col("ma7_close")
    was_held = F.lag("held", 1, False).over(window)
    log_return = F.when(
        was_held, F.log(price) - F.log(F.lag(price).over(window))
    ).otherwise(0)
    return (
        daily_indicators(prices.withColumn("closing_price", price))
        .withColumn("held", F.lag(signal, 1, False).over(window))
        .withColumns({"traded": F.col("held") != was_held, "gain": log_return})
        .withColumn("trades", F.count_if("traded").over(window))
        .select(
            *("ticker", "trade_date", "held", "trades"),
            (F.exp(F.sum("gain").over(window)) * F.pow(1 - trade_cost, "trades")).alias(
                "equity"
            ),
            (price / F.first(price).over(window)).alias("buy_hold_equity"),
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    peak = F.max(F.struct("close", "trade_date")).over(ticker_date_window())
    drawdown = F.struct(
        percent_change("close", "peak.close").alias("pct"), "trade_date", "peak"
    )
    drawdown_filter = "FILTER (WHERE worst.pct < 0)"
    recovered = (
        "worst.pct < 0 AND trade_date > worst.trade_date AND close >= worst.peak.close"
    )
    return (
        bars.withColumn("peak", peak)
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("ticker")))
        .groupBy("ticker")
        .agg(
            F.expr("min(worst.pct) AS drawdown_pct"),
            F.expr(f"min(worst.peak.trade_date) {drawdown_filter} AS peak_date"),
            F.expr(f"min(worst.trade_date) {drawdown_filter} AS trough_date"),
            F.expr(f"min(trade_date) FILTER (WHERE {recovered}) AS recovery_date"),
        )
    )


def return_streaks(bars: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Find streaks of consecutive gains or losses. A zero or null return ends a streak."""
    direction = F.expr(
        "CASE WHEN return_pct > 0 THEN 'up' WHEN return_pct < 0 THEN 'down' END"
    )
    total = percent_change(
        F.max_by("close", "trade_date"), F.min_by("prev_close", "trade_date")
    )
    return (
        with_returns(bars)
        .withColumn("direction", direction)
        .withColumn(
            "turns",
            ~F.equal_null("direction", F.lag("direction").over(ticker_date_window())),
        )
        .withColumn("run", F.count_if("turns").over(ticker_date_window()))
        .filter("direction IS NOT NULL")
        .groupBy("ticker", "run", "direction")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("sessions"),
            total.alias("total_return_pct"),
        )
        .filter(F.col("sessions") >= min_sessions)
        .select(
            "ticker",
            "start_date",
            "end_date",
            "direction",
            "sessions",
            "total_return_pct",
        )
    )


def volume_spikes(bars: DataFrame, sessions: int = 20, factor: float = 3) -> DataFrame:
    """Return bars with at least ``factor`` times the median volume of the previous ``sessions``."""
    volumes = F.sort_array(
        F.collect_list("volume").over(ticker_date_window().rowsBetween(-sessions, -1))
    )
    median = f"(before[{(sessions - 1) // 2}] + before[{sessions // 2}]) / 2"
    return (
        bars.filter("volume >= 0")
        .withColumn("before", volumes)
        .withColumn(
            "median_volume", F.expr(f"if(size(before) = {sessions}, {median}, NULL)")
        )
        .filter(f"median_volume > 0 AND volume >= {factor} * median_volume")
        .select("ticker", "trade_date", "volume", "median_volume")
        .withColumn("ratio", F.expr("volume / median_volume"))
    )


def yearly_highs_lows(
    bars: DataFrame, days: int = 365, min_sessions: int = 60
) -> DataFrame:
    """Return closes that set a new high or low over the prior ``days``, with the previous record.

    A sliding maximum would rescan a year of bars for each row. Instead, dates are bucketed into
    blocks of ``days``, so the lookback is a suffix of the previous block plus a prefix of the
    current one, and each part is a running maximum.
    """
    asc_window = Window.partitionBy("ticker").orderBy("day")
    prior_window = asc_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = asc_window.rangeBetween(Window.unboundedPreceding, -days - 1)
    desc_window = Window.partitionBy("ticker").orderBy(F.desc("day"))
    suffix_window = desc_window.rangeBetween(Window.unboundedPreceding, days)

    def rolling_extreme(sign: str) -> Column:
        bar = f"struct({sign}close AS level, trade_date) AS bar"
        prefix_max = F.max(F.expr(f"struct(block, {bar})")).over(prior_window)
        suffix_max = F.max(F.expr(f"struct(-block AS age, block, {bar})")).over(
            suffix_window
        )
        return F.greatest(
            F.when(prefix_max["block"] == F.col("block"), prefix_max["bar"]),
            F.when(suffix_max["block"] < F.col("block"), suffix_max["bar"]),
        )

    # Repartition first; otherwise the window structs would be built before the shuffle and bloat it.
    # Rows grow after the shuffle, so fix the partition count to prevent coalescing by input size.
    by_ticker = bars.repartition(shuffle_tasks(bars.sparkSession), "ticker")
    return (
        by_ticker.withColumn("day", F.unix_date("trade_date"))
        .withColumn("block", F.floor(F.col("day") / days))
        .withColumns(
            {
                "sessions": F.count("*").over(prior_window)
                - F.count("*").over(expired_window),
                "highest": rolling_extreme("+"),
                "lowest": rolling_extreme("-"),
            }
        )
        .filter(
            f"sessions >= {min_sessions} AND (close > highest.level OR -close > lowest.level)"
        )
        .withColumn("kind", F.expr("if(close > highest.level, 'high', 'low')"))
        .selectExpr(
            "ticker",
            "trade_date",
            "kind",
            "close",
            "if(kind = 'high', highest.level, -lowest.level) AS previous_record",
            "if(kind = 'high', highest.trade_date, lowest.trade_date) AS previous_date",
        )
    )


def adjustment_events(
    bars: DataFrame, low: float = 0.995, high: float = 1.005
) -> DataFrame:
    """Detect splits and dividends from jumps in the ratio of adjusted to unadjusted close."""
    bar = F.struct("trade_date", "close", "adj_close", "factor")
    return (
        bars.filter("adj_close > 0")
        .withColumn("factor", F.try_divide("adj_close", "close"))
        .withColumn("before", F.lag(bar).over(ticker_date_window()))
        .select(
            "ticker",
            "trade_date",
            F.col("before.trade_date").alias("previous_date"),
            F.try_divide("factor", "before.factor").alias("factor_ratio"),
            percent_change("close", "before.close").alias("raw_return_pct"),
            percent_change("adj_close", "before.adj_close").alias(
                "adjusted_return_pct"
            ),
        )
        .filter(~F.col("factor_ratio").between(low, high))
    )
