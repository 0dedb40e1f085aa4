"""Compact summaries of large tables: distinct counts, quantiles and heavy hitters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.analytics.bars import daily_returns
from quotelake.functions.dates import day_label
from quotelake.operators.dedup import HAS_KEY
from quotelake.sources.day_table import DayTable

# 2^14 registers take 16 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

OVERALL_PERIOD = "all"


def _month_label(day_col: Column) -> Column:
    return F.substring_index(day_col, "-", 2)


def delivery_sketches(spark: SparkSession, path: str) -> DayTable:
    """Return the table of mergeable sketches, with one row per fetch date."""
    return DayTable(
        spark, path, "row_count bigint, tickers binary, bars binary, dt string", []
    )


def summarize_days(deliveries: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of tickers and bars for each fetch date."""
    return (
        deliveries.filter(HAS_KEY)
        .groupBy(day_label("fetched_at").alias("dt"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("ticker", "date"), _SKETCH_BITS).alias("bars"),
        )
    )


def distinct_bars(summaries: DataFrame) -> DataFrame:
    """Estimate distinct tickers and bars per day, per month and overall from the daily sketches."""
    periods = F.array("dt", _month_label(F.col("dt")), F.lit(OVERALL_PERIOD))
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("approx_tickers"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("approx_bars"),
        )
    )


def return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate the quantiles of the daily returns per month and overall."""
    periods = F.array(_month_label(day_label("trade_date")), F.lit(OVERALL_PERIOD))
    estimates = F.percentile_approx(
        "return_pct", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        daily_returns(bars)
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.count("*").alias("observations"), estimates.alias("estimates"))
        .selectExpr(
            "period",
            "observations",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def heavy_tickers(deliveries: DataFrame, min_share_pct: float = 2) -> DataFrame:
    """Return tickers that account for at least ``min_share_pct`` percent of a fetch date's rows.

    Partial aggregation runs before the shuffle, so hot keys cost no more than other keys. Exact
    counts are therefore cheap, and ``approx_rows`` is exact despite its name.
    """
    rows = deliveries.filter("ticker IS NOT NULL").withColumn(
        "fetch_day", F.to_date("fetched_at")
    )
    counts = rows.groupBy("fetch_day", "ticker").agg(F.count("*").alias("approx_rows"))
    daily_totals = counts.groupBy("fetch_day").agg(
        F.sum("approx_rows").alias("day_rows")
    )
    counts_with_totals = counts.join(F.broadcast(daily_totals), "fetch_day")
    return counts_with_totals.filter(f"approx_rows * 100 >= {min_share_pct} * day_rows")
