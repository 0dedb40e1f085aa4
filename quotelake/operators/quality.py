"""Row-level and partition-level data quality checks for the raw layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numbers import finite_or_null
from quotelake.operators.dedup import HAS_KEY
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS
from quotelake.operators.normalize import normalize_quotes
from quotelake.operators.skew import broadcast_if_small, aggregate_in_bounded_tasks
from quotelake.schemas import MEASURES, UNDATED

# Maps each row-level fault to the SQL predicate that detects it; ``bar`` is a struct of the finite
# measures. A predicate that evaluates to null does not flag the row.
FAULT_CONDITIONS = {
    "no_ticker": "coalesce(ticker, '') = ''",
    "no_date": "date IS NULL",
    "wrong_dt": "dt <> string(to_date(date))",
    "no_close": "bar.close IS NULL",
    "bad_price": "least(bar.open, bar.high, bar.low, bar.close) <= 0",
    "bad_range": (
        "greatest(bar.open, bar.close, bar.low) > bar.high OR least(bar.open, bar.close) < bar.low"
    ),
    "bad_volume": "bar.volume < 0",
}

# These checks count defects and pass at zero. All others count required data and pass above zero.
_ZERO_TOLERANCE_CHECKS = ("null_dates", "dt_mismatches", "repeated_keys")


def with_faults(raw_df: DataFrame) -> DataFrame:
    """Add ``faults``: a comma-separated list of the row's failed checks, or null if it is valid."""
    fault_exprs = ", ".join(
        f"if({condition}, '{fault}', NULL)"
        for fault, condition in FAULT_CONDITIONS.items()
    )
    return (
        raw_df.withColumn(
            "bar", F.struct(*(finite_or_null(name).alias(name) for name in MEASURES))
        )
        .withColumn("faults", F.expr(f"nullif(concat_ws(',', {fault_exprs}), '')"))
        .drop("bar")
    )


def stale_days(
    raw_df: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the days with late-arriving rows in their lookback window, with counts.

    A row is late if it arrived after the day's own last row. An arrival only triggers a refine of
    its own day, so these days need reprocessing.
    """
    quotes = normalize_quotes(raw_df)
    lookback_dates = (
        quotes.groupBy("dt")
        .agg(
            F.max("trade_date").alias("last_day"), F.max("quote_id").alias("refined_at")
        )
        .selectExpr("*", f"explode(sequence(0, {lookback_days})) AS back")
        .selectExpr("dt", "refined_at", "last_day - back AS trade_date")
    )
    return (
        quotes.filter(HAS_KEY)
        .drop("dt")
        .join(broadcast_if_small(lookback_dates), "trade_date")
        .filter("quote_id > refined_at")
        .groupBy("dt")
        .agg(
            F.count("*").alias("late_rows"), F.count_distinct("ticker").alias("tickers")
        )
    )


def validate_quotes(
    raw_df: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Run the refine job's checks on each day, returning observed values and pass/fail results.

    Raises if the ticker, date or close column is missing. Failed checks are only reported as rows.
    """
    quotes = normalize_quotes(raw_df).fillna({"dt": UNDATED})
    last_days = quotes.groupBy("dt").agg(F.max("trade_date").alias("last_day"))
    unit_counts = quotes.selectExpr("dt", "ticker", "trade_date", "1L AS n")
    unit_counts = unit_counts.join(broadcast_if_small(last_days), "dt")
    # The result is partitioned by ticker, so the window and per-ticker counts need no new shuffle.
    daily_counts = aggregate_in_bounded_tasks(
        unit_counts, raw_df.count(), "ticker", _sum_ticker_day_counts
    )
    lookback_counts = _with_lookback_counts(daily_counts, lookback_days)
    has_key = "ticker IS NOT NULL AND trade_date IS NOT NULL"
    ticker_metrics = {
        "dated_rows": "sum(n) FILTER (WHERE trade_date IS NOT NULL)",
        "tickers": "int(ticker IS NOT NULL)",
        "lookback_rows": f"max(lookback) FILTER (WHERE {has_key} AND trade_date = last_day)",
        "day_rows": f"sum(n) FILTER (WHERE {has_key} AND trade_date >= last_day - {lookback_days})",
        "null_dates": "sum(n) FILTER (WHERE trade_date IS NULL)",
        "dt_mismatches": "sum(n) FILTER (WHERE string(trade_date) <> dt)",
        "repeated_keys": f"count_if({has_key} AND n > 1)",
    }
    return (
        lookback_counts.groupBy("dt", "ticker")
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in ticker_metrics.items()
            )
        )
        .groupBy("dt")
        .agg(*(F.expr(f"zeroifnull(sum({name})) AS {name}") for name in ticker_metrics))
        .unpivot("dt", list(ticker_metrics), "check_name", "observed")
        .withColumn(
            "passed",
            F.col("check_name").isin(*_ZERO_TOLERANCE_CHECKS) == F.expr("observed = 0"),
        )
    )


def _sum_ticker_day_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dt", "ticker", "trade_date", "last_day").agg(
        F.sum("n").alias("n")
    )


def _with_lookback_counts(daily_counts: DataFrame, lookback_days: int) -> DataFrame:
    """Add each ticker's rolling row count over the lookback, using a window to avoid a range join.

    A row not dated on its partition's ``last_day`` adds a zero-count placeholder on that date, so
    the window is also evaluated there.
    """
    dates_expr = "array_distinct(array(trade_date, last_day))"
    padded_df = daily_counts.selectExpr(
        "*", f"posexplode({dates_expr}) AS (added, day)"
    ).selectExpr(
        "dt", "ticker", "last_day", "day AS trade_date", "if(added = 0, n, 0) AS n"
    )
    ticker_window = Window.partitionBy("ticker").orderBy(F.unix_date("trade_date"))
    return padded_df.withColumn(
        "lookback", F.sum("n").over(ticker_window.rangeBetween(-lookback_days, 0))
    )
