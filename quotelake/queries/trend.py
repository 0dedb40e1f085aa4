"""Time-series metrics computed per ticker."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import sessions, smoothing, trend
from quotelake.analytics.bars import deduplicate_raw_quotes
from quotelake.queries.common import BARS, indicators_cte, read_bars
from quotelake.sources.tables import read_table


def fill_missing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-fill each ticker's closing price across missing trading sessions."""
    return sessions.fill_missing_sessions(read_bars(spark, tables_dir))


FILL_MISSING_SESSIONS_SQL = f"""
    WITH {BARS},
    lives AS (
        SELECT ticker, min(trade_date) AS born, max(trade_date) AS ended FROM bars GROUP BY ticker
    ),
    panel AS (
        SELECT ticker, trade_date
        FROM lives JOIN (SELECT DISTINCT trade_date FROM bars) ON trade_date BETWEEN born AND ended
    )
    SELECT panel.*, close, bars.trade_date AS source_date, source_date < panel.trade_date AS filled
    FROM panel ASOF JOIN bars ON panel.ticker = bars.ticker AND panel.trade_date >= bars.trade_date
"""


def period_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly OHLCV bars."""
    return trend.period_bars(read_bars(spark, tables_dir))


PERIOD_BARS_SQL = f"""
    WITH {BARS}
    SELECT ticker, period, date_trunc(period, trade_date)::DATE AS period_start,
           first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high,
           min(low) AS low, last(close ORDER BY trade_date) AS close, sum(volume) AS volume,
           count(*) AS sessions
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars) GROUP BY 1, 2, 3
"""


def trailing_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each bar's trailing returns over 7, 30, 90 and 365 days."""
    return trend.trailing_returns(read_bars(spark, tables_dir))


TRAILING_RETURNS_SQL = f"""
    WITH {BARS}
    SELECT b.ticker, b.trade_date,
           (b.close / w.close - 1) * 100 AS return_7d, (b.close / m.close - 1) * 100 AS return_30d,
           (b.close / q.close - 1) * 100 AS return_90d, (b.close / y.close - 1) * 100 AS return_365d
    FROM bars b
    ASOF LEFT JOIN bars w ON w.ticker = b.ticker AND b.trade_date - 7 >= w.trade_date
    ASOF LEFT JOIN bars m ON m.ticker = b.ticker AND b.trade_date - 30 >= m.trade_date
    ASOF LEFT JOIN bars q ON q.ticker = b.ticker AND b.trade_date - 90 >= q.trade_date
    ASOF LEFT JOIN bars y ON y.ticker = b.ticker AND b.trade_date - 365 >= y.trade_date
"""


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each ticker's annualized volatility over a rolling window of 20 returns."""
    return trend.rolling_volatility(read_bars(spark, tables_dir))


ROLLING_VOLATILITY_SQL = f"""
    WITH {BARS}
    SELECT ticker, trade_date, stddev_samp(return_pct) OVER w * sqrt(252) AS volatility_pct
    FROM returns WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
    QUALIFY count(*) OVER w = 20
"""


def ma7_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the dates on which the close crosses its seven-session moving average."""
    return trend.ma7_crossovers(read_bars(spark, tables_dir))


MA7_CROSSOVERS_SQL = f"""
    WITH {BARS}, {indicators_cte("bars")},
    sided AS (
        SELECT ticker, trade_date, if(closing_price > ma7_close, 'above', 'below') AS side,
               closing_price AS close, ma7_close
        FROM indicators WHERE abs(closing_price - ma7_close) > 1e-9 * ma7_close
    )
    SELECT * FROM sided QUALIFY side <> lag(side) OVER (PARTITION BY ticker ORDER BY trade_date)
"""


def backtest_trend_rule(
    spark: SparkSession, tables_dir: str, trade_cost: float = 0.001
) -> DataFrame:
    """Backtest holding each ticker only while above its moving average, versus buy-and-hold."""
    deduplicated_df = deduplicate_raw_quotes(
        read_table(spark, tables_dir, "raw_quotes")
    )
    return trend.backtest_trend_rule(deduplicated_df, trade_cost)


BACKTEST_TREND_RULE_SQL = f"""
    WITH {BARS},
    priced AS (SELECT ticker, trade_date, adj_close AS close FROM last_quotes WHERE adj_close > 0),
    {indicators_cte("priced")},
    positions AS (
        SELECT *, lag(closing_price > (1 + 1e-9) * ma7_close, 1, false) OVER w AS held
        FROM indicators WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    ),
    moves AS (
        SELECT *, held <> lag(held, 1, false) OVER w AS traded,
               if(lag(held) OVER w, closing_price / lag(closing_price) OVER w, 1) AS growth
        FROM positions WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    )
    SELECT ticker, trade_date, held, count(*) FILTER (traded) OVER w AS trades,
           product(growth * if(traded, 0.999, 1)) OVER w AS equity,
           closing_price / first(closing_price) OVER w AS buy_hold_equity
    FROM moves WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
"""


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    return trend.max_drawdown(read_bars(spark, tables_dir))


MAX_DRAWDOWN_SQL = f"""
    WITH {BARS},
    falls AS (
        SELECT ticker, trade_date, max(close) OVER w AS peak,
               (close / max(close) OVER w - 1) * 100 AS drawdown_pct
        FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    ),
    worst AS (
        SELECT ticker, drawdown_pct, peak, if(drawdown_pct < 0, trade_date, NULL) AS trough_date
        FROM falls
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown_pct, trade_date) = 1
    )
    SELECT ticker, drawdown_pct,
           max(trade_date) FILTER (trade_date < trough_date AND close = peak) AS peak_date,
           trough_date,
           min(trade_date) FILTER (trade_date > trough_date AND close >= peak) AS recovery_date
    FROM worst JOIN bars USING (ticker) GROUP BY ticker, drawdown_pct, trough_date
"""


def return_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive gains or losses."""
    return trend.return_streaks(read_bars(spark, tables_dir))


RETURN_STREAKS_SQL = f"""
    WITH {BARS},
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
                - row_number() OVER (PARTITION BY ticker, sign(return_pct) ORDER BY trade_date)
                  AS run
        FROM steps
    )
    SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date,
           if(return_pct > 0, 'up', 'down') AS direction, count(*) AS sessions,
           (arg_max(close, trade_date) / arg_min(prev_close, trade_date) - 1) * 100
               AS total_return_pct
    FROM runs WHERE return_pct <> 0 GROUP BY ticker, direction, run HAVING count(*) >= 3
"""


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find sessions with volume at least three times the ticker's trailing median."""
    return trend.volume_spikes(read_bars(spark, tables_dir))


VOLUME_SPIKES_SQL = f"""
    WITH {BARS},
    usual AS (
        SELECT ticker, trade_date, volume, median(volume) OVER w AS median_volume
        FROM bars WHERE volume >= 0
        WINDOW w AS (
            PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
        )
        QUALIFY count(*) OVER w = 20
    )
    SELECT *, volume / median_volume AS ratio FROM usual
    WHERE median_volume > 0 AND volume >= 3 * median_volume
"""


def yearly_highs_lows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find closing prices that set a new 52-week high or low."""
    return trend.yearly_highs_lows(read_bars(spark, tables_dir))


YEARLY_HIGHS_LOWS_SQL = f"""
    WITH {BARS},
    years AS (
        SELECT *, max(close) OVER w AS highest, min(close) OVER w AS lowest FROM bars
        WINDOW w AS (
            PARTITION BY ticker ORDER BY trade_date
            RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
        QUALIFY count(*) OVER w >= 60
    ),
    broken AS (
        SELECT ticker, trade_date, if(close > highest, 'high', 'low') AS kind, close,
               if(close > highest, highest, lowest) AS previous_record
        FROM years WHERE close > highest OR close < lowest
    )
    SELECT broken.*, bars.trade_date AS previous_date FROM broken ASOF JOIN bars
      ON bars.ticker = broken.ticker AND bars.close = previous_record
     AND broken.trade_date > bars.trade_date
"""


def adjustment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect splits and dividends and compare their adjusted and unadjusted returns."""
    return trend.adjustment_events(read_bars(spark, tables_dir))


ADJUSTMENT_EVENTS_SQL = f"""
    WITH {BARS}
    SELECT ticker, trade_date, lag(trade_date) OVER w AS previous_date,
           (adj_close / close) / lag(adj_close / close) OVER w AS factor_ratio,
           (close / lag(close) OVER w - 1) * 100 AS raw_return_pct,
           (adj_close / lag(adj_close) OVER w - 1) * 100 AS adjusted_return_pct
    FROM bars WHERE adj_close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY factor_ratio > 1.005 OR factor_ratio < 0.995
"""


def ema_macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute EMA 12, EMA 26, MACD and its signal line over each ticker's full history."""
    return smoothing.ema_macd(read_bars(spark, tables_dir))


EMA_MACD_SQL = f"""
    WITH RECURSIVE {BARS},
    numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n FROM bars
    ),
    smoothed AS (
        SELECT ticker, trade_date, n, close AS ema12, close AS ema26, 0::DOUBLE AS macd_signal
        FROM numbered WHERE n = 1
        UNION ALL
        SELECT bar.ticker, bar.trade_date, bar.n, ema12 + (close - ema12) * 2 / 13 AS fast,
               ema26 + (close - ema26) * 2 / 27 AS slow,
               macd_signal + (fast - slow - macd_signal) * 2 / 10
        FROM smoothed JOIN numbered bar ON bar.ticker = smoothed.ticker AND bar.n = smoothed.n + 1
    )
    SELECT ticker, trade_date, ema12, ema26, ema12 - ema26 AS macd, macd_signal FROM smoothed
"""


def wilder_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the 14-session relative strength index (RSI) over each ticker's full history."""
    return smoothing.wilder_rsi(read_bars(spark, tables_dir))


WILDER_RSI_SQL = f"""
    WITH RECURSIVE {BARS},
    moves AS MATERIALIZED (
        SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n,
               greatest(close - prev_close, 0) AS gain, greatest(prev_close - close, 0) AS loss
        FROM steps WHERE prev_close IS NOT NULL
    ),
    smoothed AS (
        SELECT ticker, max(trade_date) AS trade_date, max(n) AS n,
               avg(gain) AS up, avg(loss) AS down
        FROM moves WHERE n <= 14 GROUP BY ticker HAVING count(*) = 14
        UNION ALL
        SELECT bar.ticker, bar.trade_date, bar.n, (13 * up + gain) / 14, (13 * down + loss) / 14
        FROM smoothed JOIN moves bar ON bar.ticker = smoothed.ticker AND bar.n = smoothed.n + 1
    )
    SELECT ticker, trade_date, if(up + down = 0, 50, 100 * up / (up + down)) AS rsi FROM smoothed
"""
