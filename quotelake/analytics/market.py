"""Daily and monthly cross-sectional metrics over all tickers.

Group size grows with the number of tickers, so no group is sorted or held in a single task. Ranks
come from running totals over range slices, and the per-day or per-month aggregates are joined back
with a broadcast join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.bars import daily_returns
from quotelake.functions.numbers import percent_change
from quotelake.operators.skew import assign_range_slices, with_running_totals


def top_movers_by_day(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Tasks keep their local top N before the shuffle."""
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs("return_pct").desc(), "ticker"
    )
    return (
        daily_returns(bars)
        .filter("return_pct <> 0")
        .withColumn("side", F.expr("if(return_pct > 0, 'gainer', 'loser')"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumnRenamed("return_pct", "daily_return_pct")
        .select("trade_date", "side", "place", "ticker", "close", "daily_return_pct")
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, the advance-decline line and the exact median return."""
    order_by = ["return_pct", "ticker"]
    returns = assign_range_slices(
        daily_returns(bars).select("trade_date", *order_by), ["trade_date"], order_by
    )
    daily_counts = returns.groupBy("trade_date").agg(
        F.expr("count_if(return_pct > 0) AS advancers"),
        F.expr("count_if(return_pct < 0) AS decliners"),
        F.expr("count_if(return_pct = 0) AS unchanged"),
    )
    # An unpartitioned window is safe here because its input has only one row per day.
    advance_decline_line = F.sum(F.expr("advancers - decliners")).over(
        Window.orderBy("trade_date")
    )
    return (
        with_running_totals(returns, ["trade_date"], order_by, {"place": F.lit(1)})
        .join(F.broadcast(daily_counts), "trade_date")
        .filter("2 * place - (advancers + decliners + unchanged) BETWEEN 0 AND 2")
        .groupBy(*daily_counts.columns)
        .agg(F.avg("return_pct").alias("median_return_pct"))
        .select(
            *daily_counts.columns,
            advance_decline_line.alias("advance_decline_line"),
            "median_return_pct",
        )
    )


def liquidity_ranking(bars: DataFrame) -> DataFrame:
    """Rank tickers by monthly turnover, with their individual and cumulative market share."""
    monthly = (
        bars.filter("volume > 0")
        .groupBy(F.trunc("trade_date", "month").alias("month_start"), "ticker")
        .agg(F.expr("sum(close * volume) AS turnover"), F.count("*").alias("sessions"))
    )
    # Round to cents so that floating-point summation order does not affect the ranking.
    order_by = [F.round("turnover", 2).desc(), "ticker"]
    sliced = assign_range_slices(monthly, ["month_start"], order_by)
    market_turnover = sliced.groupBy("month_start").agg(
        F.sum("turnover").alias("market")
    )
    increments = {"place": F.lit(1), "so_far": F.col("turnover")}
    return (
        with_running_totals(sliced, ["month_start"], order_by, increments)
        .join(F.broadcast(market_turnover), "month_start")
        .selectExpr(
            *monthly.columns,
            "place",
            "try_divide(turnover, market) * 100 AS share_pct",
            "try_divide(so_far, market) * 100 AS cumulative_pct",
        )
    )


def market_beta(bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each ticker's OLS beta, alpha and R-squared against the equal-weight market."""
    returns = daily_returns(bars)
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("return_pct").alias("market")
    )
    market_varies = "min(market) < max(market)"
    both_vary = f"{market_varies} AND min(return_pct) < max(return_pct)"
    return (
        returns.join(F.broadcast(market_returns), "trade_date", "left")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("observations"),
            F.expr(
                f"if({market_varies}, regr_slope(return_pct, market), NULL) AS beta"
            ),
            F.expr(
                f"if({market_varies}, regr_intercept(return_pct, market), NULL) AS alpha_pct"
            ),
            F.expr(f"if({both_vary}, regr_r2(return_pct, market), NULL) AS r_squared"),
        )
        .filter(F.col("observations") >= min_returns)
    )


def momentum_deciles(bars: DataFrame, lookback_months: int = 3) -> DataFrame:
    """Bucket tickers into monthly deciles by trailing return and average their forward returns."""
    month_window = Window.partitionBy("ticker").orderBy("month_no")

    def lag_close(months: int) -> Column:
        return F.max("close").over(month_window.rangeBetween(-months, -months))

    monthly_returns = (
        bars.groupBy("ticker", F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.max_by("close", "trade_date").alias("close"))
        .withColumn("month_no", F.expr("year(month_start) * 12 + month(month_start)"))
        .select(
            "month_start",
            "ticker",
            percent_change(lag_close(1), lag_close(1 + lookback_months)).alias("past"),
            percent_change("close", lag_close(1)).alias("next"),
        )
        .filter("past IS NOT NULL")
    )
    order_by = ["past", "ticker"]
    sliced = assign_range_slices(monthly_returns, ["month_start"], order_by)
    return (
        with_running_totals(sliced, ["month_start"], order_by, {"place": F.lit(1)})
        .join(F.broadcast(sliced.groupBy("month_start").count()), "month_start")
        .groupBy("month_start", F.expr("int(10 * (place - 1) div count + 1) AS decile"))
        .agg(
            F.count("*").alias("tickers"),
            F.avg("past").alias("past_return_pct"),
            F.avg("next").alias("next_return_pct"),
        )
    )
