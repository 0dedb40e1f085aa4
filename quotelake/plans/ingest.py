"""Ingest vendor data into the raw layer."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.days import check_bounds, day_labels
from quotelake.errors import NoDataError
from quotelake.operators.backfills import rejected_requests
from quotelake.operators.dedup import HAS_KEY, deduplicate_bars, latest_per_ticker
from quotelake.operators.deliveries import latest_bar_versions
from quotelake.operators.frames import (
    download_gaps,
    expand_other_fields,
    downloads_over_field_limit,
    wide_to_long,
)
from quotelake.operators.normalize import add_partition_columns
from quotelake.operators.tickers import restrict_to_tickers, sanitize_tickers, universe
from quotelake.runtime.scratch import materialize
from quotelake.runtime.tasks import ensure_parallelism
from quotelake.schemas import RAW_COLUMNS
from quotelake.sources.lake import Lake
from quotelake.sources.raw_layer import RawLayer

log = logging.getLogger(__name__)

# Each extra vendor field becomes a column, so exceeding this limit indicates a malformed download.
MAX_OTHER_FIELDS = 1000


@dataclass(frozen=True)
class LoadReport:
    """Summary of the data loaded into the raw layer."""

    rows: int
    tickers: int
    days: list[str]


@dataclass(frozen=True)
class IngestReport(LoadReport):
    """``download_gaps`` counts requests with no data; ``reports/download_gaps`` lists them."""

    download_gaps: int


@dataclass(frozen=True)
class BackfillReport(LoadReport):
    """``days`` lists the overwritten partitions; the rest of the range is unchanged."""

    days_without_data: list[str]


def clean_universe(ticker_lists: DataFrame) -> DataFrame:
    """Sanitize manually entered ticker lists into an ordered universe and log its size."""
    tickers = sanitize_tickers(ticker_lists)
    log.info("the universe has %d tickers", tickers.count())
    return tickers


def stage_bars(
    select_bars: Callable[[DataFrame], DataFrame],
    lines: DataFrame,
    ticker_lists: DataFrame,
    lake: Lake,
) -> tuple[DataFrame, LoadReport]:
    """Apply ``select_bars`` to ``lines``, filter to the universe and materialize as raw rows.

    Downloads that would exceed the extra field limit are written to ``quarantine/downloads``.
    """
    universe_bars = restrict_to_tickers(select_bars(lines), universe(ticker_lists))
    staged = materialize(
        add_partition_columns(universe_bars).select(*RAW_COLUMNS, "other_fields"),
        "bars",
    )
    row_count, ticker_count, days, has_other_fields = staged.agg(
        F.count("*"),
        F.count_distinct("ticker"),
        F.sort_array(F.collect_set("dt")),
        F.bool_or(F.size("other_fields") > 0),
    ).first()
    field_names = staged.select(
        F.explode(F.map_keys("other_fields")).alias("name")
    ).distinct()
    other_fields = (
        [row.name for row in field_names.take(MAX_OTHER_FIELDS + 1)]
        if has_other_fields
        else []
    )
    if len(other_fields) > MAX_OTHER_FIELDS:
        rejected_batches = materialize(
            downloads_over_field_limit(lines, MAX_OTHER_FIELDS), "floods"
        )
        lake.quarantine(
            "downloads", lines.join(rejected_batches, "batch_id", "left_semi")
        )
        return stage_bars(
            select_bars,
            lines.join(rejected_batches, "batch_id", "left_anti"),
            ticker_lists,
            lake,
        )
    return expand_other_fields(staged, other_fields), LoadReport(
        row_count, ticker_count, days
    )


def _latest_bars(lines: DataFrame) -> DataFrame:
    return latest_per_ticker(wide_to_long(ensure_parallelism(lines)), "line_id")


def _bars_on_target_date(lines: DataFrame) -> DataFrame:
    return deduplicate_bars(
        wide_to_long(ensure_parallelism(lines.filter("to_date(date) = target_date"))),
        "line_id",
    )


def ingest_latest(
    ticker_lists: DataFrame, frames: DataFrame, lake: Lake
) -> IngestReport:
    """Upsert each listed ticker's latest bar from the daily downloads into the raw layer.

    If a ticker last traded on an earlier day, its bar is merged with that partition's rows.
    Empty downloads are skipped and reported. Raises ``NoDataError`` if no bars remain.
    """
    daily_lines = frames.filter("target_date IS NULL")
    gap_count = lake.report("download_gaps", download_gaps(daily_lines))
    bars, load_report = stage_bars(_latest_bars, daily_lines, ticker_lists, lake)
    if not load_report.rows:
        raise NoDataError("the daily downloads hold no bar for any listed ticker")
    RawLayer(frames.sparkSession, lake.raw).merge(bars, load_report.days)
    report = IngestReport(
        load_report.rows, load_report.tickers, load_report.days, gap_count
    )
    log.info("loaded %s", report)
    return report


def backfill_range(
    ticker_lists: DataFrame,
    frames: DataFrame,
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    today: date | None = None,
) -> BackfillReport:
    """Backfill raw partitions from ``start`` to ``end`` inclusive using single-day downloads.

    The range defaults to this week's Monday through today. Days with bars are fully
    overwritten; days without bars are reported and left unchanged.
    """
    today = today or date.today()
    start = start or today - timedelta(today.weekday())
    end = end or today
    check_bounds(start, end)
    lines = frames.filter(F.col("target_date").between(start, end))
    bars, load_report = stage_bars(_bars_on_target_date, lines, ticker_lists, lake)
    RawLayer(frames.sparkSession, lake.raw).replace_days(bars, across_files=True)
    days_without_data = sorted(set(day_labels(start, end)) - set(load_report.days))
    report = BackfillReport(
        load_report.rows, load_report.tickers, load_report.days, days_without_data
    )
    log.info("backfilled %s", report)
    return report


def write_raw_daily(deliveries: DataFrame, lake: Lake) -> int:
    """Overwrite the raw partition of each delivered day with the latest version of each bar.

    Returns the number of rows quarantined for a missing ticker or date.
    """
    layer = RawLayer(deliveries.sparkSession, lake.raw)
    layer.replace_days(latest_bar_versions(deliveries), across_files=True)
    return lake.quarantine(
        "unkeyed_bars", deliveries.filter(f"NOT ({HAS_KEY})").distinct()
    )


def report_rejected_requests(requests: DataFrame, lake: Lake) -> int:
    """Report rejected backfill requests with their reasons and return the count."""
    return lake.report("rejected_requests", rejected_requests(requests))
