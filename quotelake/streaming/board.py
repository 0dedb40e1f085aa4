"""A live quote board with each ticker's latest close, previous close and daily return.

Every batch writes a new snapshot and readers use the latest complete one, so the board is always
readable. A snapshot stores each ticker's two latest trade dates, which is all the state needed:
once a date is no longer among the latest two, it can never be again.
"""

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.numbers import finite_or_null, percent_change
from quotelake.operators.dedup import HAS_KEY, deduplicate_by_key
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS
from quotelake.runtime import storage
from quotelake.sources.day_table import empty_table
from quotelake.sources.lake import Lake
from quotelake.streaming.batches import start_batch_stream

# Snapshot retention: a reader has this many batches to finish before its snapshot is deleted.
KEPT_SNAPSHOTS = 10

_SNAPSHOT = "ticker string, days array<struct<trade_date: date, arrival_id: bigint, close: double>>"
_COMPLETE = "_COMPLETE"


def _list_snapshot_names(spark: SparkSession, lake: Lake) -> list[str]:
    return [
        name for name in storage.list_names(spark, lake.path("board")) if name.isdigit()
    ]


def _read_latest_snapshot(spark: SparkSession, lake: Lake) -> DataFrame:
    for name in reversed(_list_snapshot_names(spark, lake)):
        if storage.exists(spark, lake.path("board", name, _COMPLETE)):
            return spark.read.schema(_SNAPSHOT).parquet(
                lake.path("board", name, "rows")
            )
    return empty_table(spark, _SNAPSHOT)


def _update_snapshot(snapshot: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into a snapshot, keeping each ticker's two latest dates, newest first."""
    valid_df = deliveries.filter(HAS_KEY).withColumn("trade_date", F.to_date("date"))
    updates_df = valid_df.select(
        "ticker", "trade_date", "arrival_id", finite_or_null("close").alias("close")
    )
    combined_df = updates_df.unionByName(snapshot.select("ticker", F.inline("days")))
    recency_rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    )
    days = F.collect_list(F.struct("trade_date", "arrival_id", "close"))
    return (
        deduplicate_by_key(combined_df, ["ticker", "trade_date"], "arrival_id")
        .withColumn("recency", recency_rank)
        .filter("recency <= 2")
        .groupBy("ticker")
        .agg(F.sort_array(days, asc=False).alias("days"))
    )


def keep_board(
    deliveries: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Update the board from a stream. Retention only applies to snapshots written by this run."""
    retained_snapshots: deque[storage.ManagedFolder] = deque()

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        snapshot_df = _update_snapshot(_read_latest_snapshot(spark, lake), batch)
        version = max(map(int, _list_snapshot_names(spark, lake)), default=0) + 1
        snapshot_dir = storage.ManagedFolder(
            spark, lake.path("board", f"{version:012}")
        )
        snapshot_df.write.parquet(f"{snapshot_dir.path}/rows")
        storage.touch(spark, f"{snapshot_dir.path}/{_COMPLETE}")
        retained_snapshots.append(snapshot_dir)
        if len(retained_snapshots) > KEPT_SNAPSHOTS:
            retained_snapshots.popleft().remove()

    return start_batch_stream(deliveries, process_batch, lake, "board", interval)


def read_board(
    spark: SparkSession, lake: Lake, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Read the board as of the last completed batch. ``prev_close`` is null beyond the lookback."""
    latest_days_df = _read_latest_snapshot(spark, lake).selectExpr(
        "ticker", "days[0] AS latest", "get(days, 1) AS previous"
    )
    within_lookback = f"previous.trade_date >= latest.trade_date - {lookback_days}"
    return latest_days_df.selectExpr(
        "ticker",
        "latest.trade_date",
        "latest.close AS closing_price",
        f"if({within_lookback}, previous.close, NULL) AS prev_close",
    ).withColumn("daily_return_pct", percent_change("closing_price", "prev_close"))
