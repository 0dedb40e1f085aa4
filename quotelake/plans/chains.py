"""Jobs that ingest raw data and refine the affected days in a single run."""

from datetime import date

from pyspark.sql import DataFrame

from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS, check_lookback
from quotelake.plans.ingest import BackfillReport, backfill_range, ingest_latest
from quotelake.plans.refine import refine_days
from quotelake.plans.reports import top_movers
from quotelake.sources.lake import Lake


def daily_close(
    ticker_lists: DataFrame,
    frames: DataFrame,
    lake: Lake,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Ingest end-of-day downloads, refine affected days and return the latest day's top gainers."""
    check_lookback(lookback_days)
    spark = frames.sparkSession
    days = ingest_latest(ticker_lists, frames, lake).days
    refine_days(spark, lake, days, lookback_days)
    return top_movers(spark, lake, max(days))


def backfill_and_refine(
    ticker_lists: DataFrame,
    frames: DataFrame,
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> BackfillReport:
    """Backfill a date range of raw partitions, then refine them against the updated history."""
    check_lookback(lookback_days)
    report = backfill_range(ticker_lists, frames, lake, start, end)
    refine_days(frames.sparkSession, lake, report.days, lookback_days)
    return report
