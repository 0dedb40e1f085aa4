"""Bootstrap a new lake from wide-format downloads, running every stage on the files written."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import EPOCH
from quotelake.operators import inventory
from quotelake.operators.dedup import deduplicate_bars, latest_per_ticker
from quotelake.operators.frames import wide_to_long
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS, check_lookback
from quotelake.operators.notices import STARTED, build_arrival_notices, route_arrivals
from quotelake.operators.tickers import (
    DEFAULT_BATCH_SIZE,
    download_batches,
    sanitize_tickers,
)
from quotelake.plans import repair
from quotelake.plans.ingest import stage_bars
from quotelake.plans.refine import refine_days
from quotelake.plans.reports import day_summaries
from quotelake.runtime.scratch import materialize
from quotelake.runtime.tasks import ensure_parallelism
from quotelake.sources.day_table import distinct_days
from quotelake.sources.lake import Lake
from quotelake.sources.parquet import listing
from quotelake.sources.raw_layer import RawLayer


def bootstrap_lake(
    ticker_lists: DataFrame,
    frames: DataFrame,
    lake: Lake,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Write a raw file per downloaded day, build notifications, then refine, audit and reconcile.

    Single-day downloads contribute the bars for their target date; daily downloads contribute each
    ticker's latest bar. Returns each day's counts, statuses and top gainer. Ticker batches are
    written to ``download_batches``, and weekdays without a file to ``reports/missing_days``. Every
    stage overwrites its previous output, so an interrupted run is safe to retry.
    """
    check_lookback(lookback_days)
    spark = frames.sparkSession
    batches = download_batches(sanitize_tickers(ticker_lists), batch_size)
    batches.write.parquet(lake.run_path("download_batches"))

    bars, load_report = stage_bars(_loaded_bars, frames, ticker_lists, lake)
    raw_layer = RawLayer(spark, lake.raw)
    raw_layer.replace_day_files(bars, load_report.days)
    objects = stored_day_files(spark, lake, load_report.days)

    notifications = materialize(build_arrival_notices(objects), "notices")
    routed_df = route_arrivals(
        notifications, lake.root, lookback_days, key_pattern=lake.key_pattern
    )
    refine_days(
        spark,
        lake,
        distinct_days(routed_df.filter(F.col("outcome") == STARTED)),
        lookback_days,
    )

    audit_df = repair.audit_raw_files(
        objects, repair.Selection(lake.raw_prefix)
    ).outcomes
    arrivals_df = inventory.reconcile_arrivals(objects, notifications, lake.raw_prefix)
    lake.report("missing_days", inventory.missing_days(objects, lake.raw_prefix))
    return (
        audit_df.selectExpr(
            "string(key_day) AS dt", "object_key", "status AS audit_status"
        )
        .join(
            arrivals_df.selectExpr("object_key", "status AS arrival_status"),
            "object_key",
        )
        .join(
            raw_layer.read(load_report.days)
            .groupBy("dt")
            .agg(F.count("*").alias("raw_rows")),
            "dt",
        )
        .join(day_summaries(spark, lake), "dt", "left")
        .select(
            *(
                "dt",
                "object_key",
                "raw_rows",
                "refined_rows",
                "audit_status",
                "arrival_status",
            ),
            *("top_ticker", "top_return_pct"),
        )
    )


def stored_day_files(
    spark: SparkSession, lake: Lake, days: Collection[str]
) -> DataFrame:
    """Read the raw files for ``days`` as an object table, naming the bucket after the lake root."""
    with listing(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files = files.load([f"{lake.raw}/dt={day}" for day in days])
    relative_path = F.substring_index("path", "/", -2)
    return files.select(
        F.lit(lake.path().rpartition("/")[2]).alias("bucket"),
        F.concat(F.lit(f"{lake.raw_prefix.strip('/')}/"), relative_path).alias(
            "object_key"
        ),
        F.expr(
            f"timestampadd(MICROSECOND, unix_micros(modificationTime), {EPOCH}) AS modified_at"
        ),
        "content",
    )


def _loaded_bars(frames: DataFrame) -> DataFrame:
    wide_df = ensure_parallelism(frames)
    target_date_bars = wide_to_long(wide_df.filter("to_date(date) = target_date"))
    latest_bars = latest_per_ticker(
        wide_to_long(wide_df.filter("target_date IS NULL")), "line_id"
    )
    return deduplicate_bars(target_date_bars.unionByName(latest_bars), "line_id")
