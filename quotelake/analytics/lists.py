"""Portfolio metrics that treat each ticker list as equal-weighted and rebalanced daily."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.bars import daily_returns
from quotelake.operators.tickers import join_members, list_members


def list_returns(ticker_lists: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the mean return per list and day. ``members`` counts the tickers with a return."""
    return (
        join_members(list_members(ticker_lists), daily_returns(bars))
        .groupBy("list_id", "trade_date")
        .agg(F.count("*").alias("members"), F.avg("return_pct").alias("return_pct"))
    )


def list_index(ticker_lists: DataFrame, bars: DataFrame) -> DataFrame:
    """Compound each list's daily returns into an index with a base of 100."""
    growth = F.product(F.expr("1 + return_pct / 100"))
    level = growth.over(Window.partitionBy("list_id").orderBy("trade_date")) * 100
    return list_returns(ticker_lists, bars).withColumn("index_level", level)


def list_value_at_risk(
    ticker_lists: DataFrame,
    bars: DataFrame,
    days_per_breach: int = 20,
    min_days: int = 60,
) -> DataFrame:
    """Compute historical VaR and expected shortfall per list on the 1/``days_per_breach`` tail."""
    list_window = Window.partitionBy("list_id")
    rank = F.row_number().over(list_window.orderBy("return_pct"))
    return (
        list_returns(ticker_lists, bars)
        .withColumns({"place": rank, "days": F.count("*").over(list_window)})
        .filter(f"days >= {min_days} AND (place - 1) * {days_per_breach} < days")
        .groupBy("list_id", "days")
        .agg(
            F.expr("0 - max(return_pct) AS var_pct"),
            F.expr("0 - least(avg(return_pct), max(return_pct)) AS shortfall_pct"),
        )
    )
