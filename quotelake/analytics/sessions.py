"""Build the trading calendar, and detect and forward-fill missing sessions."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.bars import daily_bars, ticker_date_window
from quotelake.functions.numbers import is_positive
from quotelake.operators.dedup import HAS_KEY


def session_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct ``trade_date`` with its ``session`` index and previous and next dates.

    The result has at most one row per day, so it carries a broadcast hint.
    """
    distinct_dates = df.select("trade_date").dropna().distinct()
    days = sorted(row.trade_date for row in distinct_dates.collect())
    calendar = pa.table(
        {
            "trade_date": pa.array(days, pa.date32()),
            "session": pa.array(range(len(days)), pa.int64()),
            "previous_session": pa.array([None, *days][:-1], pa.date32()),
            "next_session": pa.array([*days, None][1:], pa.date32()),
        }
    )
    return F.broadcast(df.sparkSession.createDataFrame(calendar))


def missing_session_gaps(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find gaps between each ticker's bars and count the sessions ``deliveries`` could backfill.

    Any date that appears in either table counts as a session.
    """
    trade_date = F.to_date("date").alias("trade_date")
    calendar = session_calendar(
        raw.select(trade_date).union(deliveries.select(trade_date))
    )
    loaded = daily_bars(raw).select("ticker", "trade_date", F.lit(True).alias("loaded"))
    delivered = (
        deliveries.filter(HAS_KEY)
        .filter(is_positive("close"))
        .select("ticker", trade_date)
    )
    ticker_days = (
        loaded.unionByName(delivered, allowMissingColumns=True)
        .groupBy("ticker", "trade_date")
        .agg(F.expr("count(loaded) = 0 AS only_offered"))
    )
    return (
        ticker_days.withColumn(
            "offers", F.count_if("only_offered").over(ticker_date_window())
        )
        .filter("NOT only_offered")
        .join(calendar, "trade_date")
        .withColumn(
            "before",
            F.lag(F.struct("session", "next_session", "offers")).over(
                ticker_date_window()
            ),
        )
        .filter("session - before.session > 1")
        .selectExpr(
            "ticker",
            "before.next_session AS gap_start",
            "previous_session AS gap_end",
            "session - before.session - 1 AS missing_sessions",
            "offers - before.offers AS recoverable",
        )
    )


def fill_missing_sessions(bars: DataFrame) -> DataFrame:
    """Forward-fill each close up to the ticker's next bar, producing a gap-free panel."""
    calendar = session_calendar(bars).select("trade_date", "session")
    fill_end_session = F.coalesce(
        F.lead("session").over(ticker_date_window()) - 1, "session"
    )
    return (
        bars.join(calendar, "trade_date")
        .withColumn("holds_until", fill_end_session)
        .selectExpr(
            "ticker",
            "close",
            "trade_date AS source_date",
            "explode(sequence(session, holds_until)) AS session",
        )
        .join(calendar, "session")
        .selectExpr(
            "ticker",
            "trade_date",
            "close",
            "source_date",
            "source_date < trade_date AS filled",
        )
    )
