"""Refine raw daily partitions and publish them to the catalog table."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.days import check_bounds, day_labels, expand_days, is_day
from quotelake.errors import NoDataError
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS, check_lookback
from quotelake.operators.normalize import fill_missing_dt, normalize_quotes
from quotelake.operators.refine import (
    describe_days,
    filter_lookback,
    processing_day,
    refine_quotes,
    union_refined_by_day,
    union_refined,
)
from quotelake.operators.skew import SLICE
from quotelake.schemas import REFINED_MEASURES
from quotelake.sources.date_index import DateIndex
from quotelake.sources.day_table import distinct_days, collect_per_day, in_days
from quotelake.sources.lake import Lake
from quotelake.sources.parquet import day_folders
from quotelake.sources.raw_layer import RawLayer, with_write_order
from quotelake.sources.refined_table import publish_days

log = logging.getLogger(__name__)

NO_ROWS = "the day has no rows"


@dataclass(frozen=True)
class RefineReport:
    """The days written, and why each remaining day produced no rows and is not in the table.

    ``unreadable`` lists the unreadable raw partitions that fall outside all lookback windows.
    """

    days: list[str]
    empty_days: dict[str, str]
    unreadable: dict[str, str]


def refine_day(
    spark: SparkSession,
    lake: Lake,
    input_path: str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> str:
    """Refine the day of a newly arrived raw file or directory and return that day.

    The input is only used to find its latest day; all values are read from the raw layer.
    Raises ``NoDataError`` if there is no date, no ticker or no row to write.
    """
    check_lookback(lookback_days)
    input_quotes = normalize_quotes(RawLayer(spark, lake.raw).read_input(input_path))
    day = processing_day(input_quotes).first().dt
    if day is None:
        raise NoDataError(f"cannot refine {input_path}: no row has a date")
    report = refine_days(spark, lake, [day], lookback_days)
    if report.empty_days:
        raise NoDataError(f"cannot refine {input_path}: {report.empty_days[day]}")
    return day


def refine_days(
    spark: SparkSession,
    lake: Lake,
    days: Collection[str],
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    raw: DataFrame | None = None,
) -> RefineReport:
    """Refine ``days`` in one pass. If given, ``raw`` is used instead of the lake's raw layer."""
    return _refine(spark, lake, raw, days, lookback_days)


def refine_range(
    spark: SparkSession,
    lake: Lake,
    first_day: date | None = None,
    last_day: date | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    raw: DataFrame | None = None,
) -> RefineReport:
    """Refine an inclusive date range, producing the same rows as a separate run per day.

    If given, ``raw`` is used instead of the lake's raw layer.
    """
    check_bounds(first_day, last_day)
    if first_day and last_day:
        return _refine(spark, lake, raw, day_labels(first_day, last_day), lookback_days)
    if not (first_day or last_day):
        return _refine(spark, lake, raw, None, lookback_days)
    # An open-ended range extends to the first or last day in the raw data or the refined table.
    raw_days = (
        day_folders(spark, lake.raw)
        if raw is None
        else distinct_days(fill_missing_dt(raw))
    )
    start = str(first_day or date.min)
    end = str(last_day or date.max)
    days = [
        day
        for day in {*raw_days, *day_folders(spark, lake.refined)}
        if start <= day <= end
    ]
    return _refine(spark, lake, raw, days, lookback_days)


def refined_quotes(
    raw: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the refined quotes for all days in ``raw`` without writing them."""
    last_days, _, _ = _find_days(raw, F.lit(True), lookback_days)
    return _build_refined_quotes(raw, last_days, lookback_days).drop(SLICE)


def _refine(
    spark: SparkSession,
    lake: Lake,
    raw: DataFrame | None,
    wanted: Collection[str] | None,
    lookback_days: int,
) -> RefineReport:
    """Refine the daily partitions in ``wanted``, or all partitions if it is None."""
    check_lookback(lookback_days)
    unreadable = {}
    if raw is None:
        raw, unreadable = _read_history(
            RawLayer(spark, lake.raw), wanted, lookback_days
        )
    partition_filter = F.lit(True) if wanted is None else in_days(wanted)
    last_days, row_counts, skip_reasons = _find_days(
        raw, partition_filter, lookback_days
    )
    days = sorted(last_days)
    expected_days = day_folders(spark, lake.refined) if wanted is None else wanted
    empty_days = {
        day: NO_ROWS for day in expected_days if day not in last_days
    } | skip_reasons
    quotes = _build_refined_quotes(raw, last_days, lookback_days)
    # If the output is partitioned by ticker, rows clustered by day would just be shuffled again.
    clustered_by_day = not lake.by_ticker
    refined = (
        union_refined_by_day(quotes, row_counts)
        if clustered_by_day
        else union_refined(quotes)
    )
    publish_days(refined, lake, days, empty_days, clustered_by_day)
    log.info(
        "refined %d days into %s; days without rows: %s",
        len(days),
        lake.table,
        empty_days,
    )
    for day, error in unreadable.items():
        log.warning(
            "the raw folder %s was not searched for misfiled rows: %s", day, error
        )
    return RefineReport(days, empty_days, unreadable)


def _read_history(
    layer: RawLayer, days: Collection[str] | None, lookback_days: int
) -> tuple[DataFrame, dict[str, str]]:
    """Read the partitions for ``days`` and their lookback; also return other partitions' errors."""
    if days is None:
        return layer.read(), {}
    index = DateIndex(layer, scan_anew=days)
    dates = {
        trade_date for day in days for trade_date in index.dates.get(day, ())
    }.union(days)
    history_days = index.holding(expand_days(filter(is_day, dates), lookback_days, 0))
    return layer.read(history_days.union(days)), index.problems


def _find_days(
    raw: DataFrame, partition_filter: Column, lookback_days: int
) -> tuple[dict[str, date], dict[str, int], dict[str, str]]:
    """Return last days and row counts of selected partitions with output, and why others have none."""
    # Filter on the stored ``dt`` first to enable partition pruning. Nulls are filled in later.
    candidates = normalize_quotes(raw.filter(F.isnull("dt") | partition_filter))
    filtered = candidates.filter(F.isnotnull("dt") & partition_filter)
    day_stats = collect_per_day(describe_days(filtered, lookback_days)).to_pylist()
    return (
        {day["dt"]: day["last_day"] for day in day_stats if not day["problem"]},
        {day["dt"]: day["n_rows"] for day in day_stats if not day["problem"]},
        {day["dt"]: day["problem"] for day in day_stats if day["problem"]},
    )


def _build_refined_quotes(
    raw: DataFrame, last_days: Mapping[str, date], lookback_days: int
) -> DataFrame:
    quotes = normalize_quotes(with_write_order(raw)).select(
        "dt", "ticker", "trade_date", "write_order", *REFINED_MEASURES
    )
    arrays = pa.array(last_days.keys(), pa.string()), pa.array(
        last_days.values(), pa.date32()
    )
    last_day_lookup = raw.sparkSession.createDataFrame(
        pa.table(arrays, ["dt", "last_day"])
    )
    history = filter_lookback(quotes, last_days.values(), lookback_days)
    with_last_day = history.join(F.broadcast(last_day_lookup), "dt", "left")
    return refine_quotes(with_last_day, ["write_order"], lookback_days)
