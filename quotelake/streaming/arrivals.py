"""Streaming jobs that consume object-created notifications."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.dates import day_label
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS, check_lookback
from quotelake.operators.notices import (
    FAILED,
    STARTED,
    accepted_records,
    classify_records,
    hourly_triggers,
    trigger_bursts,
)
from quotelake.plans.refine import refine_days
from quotelake.runtime.scratch import materialize
from quotelake.runtime.tasks import ensure_parallelism
from quotelake.sources.day_table import DayTable, distinct_days
from quotelake.sources.lake import Lake
from quotelake.sources.refined_table import register_refined_table
from quotelake.streaming.batches import quarantine_batch, start_batch_stream

log = logging.getLogger(__name__)

_RECORDS_SCHEMA = (
    "notice_id bigint, record_index int, received_at timestamp_ntz, bucket string,"
    " object_key string, dt string"
)


def refine_on_arrival(
    notices: DataFrame,
    lake: Lake,
    bucket: str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    raw: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Refine a date partition whenever a notification arrives for its raw file in ``bucket``.

    Dates are deduplicated within each batch, so a burst triggers one refine, while a duplicate in a
    later batch reprocesses the partition. Malformed records go to ``quarantine/notices``. If given,
    ``raw`` is read instead of the lake's raw layer.
    """
    check_lookback(lookback_days)
    spark = notices.sparkSession
    register_refined_table(spark, lake)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        records = materialize(
            classify_records(ensure_parallelism(batch), lake.key_pattern), "records"
        )
        outcome = F.col("outcome")
        quarantine_batch(records.filter(outcome == FAILED), lake, "notices", batch_id)
        if days := distinct_days(
            records.filter((outcome == STARTED) & (F.col("bucket") == bucket))
        ):
            report = refine_days(batch.sparkSession, lake, days, lookback_days, raw)
            # Batches run in a separate session, so the caller's cached file listing is now stale.
            spark.catalog.refreshTable(lake.table_name)
            for day, reason in report.empty_days.items():
                log.warning("%s was announced, but %s", day, reason)

    return start_batch_stream(
        notices, process_batch, lake, "refine_on_arrival", interval
    )


def arrival_counts_table(spark: SparkSession, lake: Lake) -> DayTable:
    """Return the table of hourly trigger counts per bucket, partitioned by date received."""
    schema = (
        "bucket string, hour_start timestamp_ntz, triggers bigint, files bigint, repeats bigint,"
        " dt string"
    )
    return DayTable(spark, lake.path("arrival_counts"), schema, ["bucket"])


def count_arrivals(
    notices: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact counts of refine triggers and distinct files per bucket and hour."""

    def aggregate_hourly(records: DataFrame) -> DataFrame:
        return hourly_triggers(records).withColumn("dt", day_label("hour_start"))

    process_batch = _make_log_batch_handler(
        lake, arrival_counts_table, day_label("received_at"), aggregate_hourly
    )
    return start_batch_stream(notices, process_batch, lake, "arrival_counts", interval)


def trigger_bursts_table(spark: SparkSession, lake: Lake) -> DayTable:
    """Return the table of notification bursts per file, partitioned by the file's data date."""
    schema = (
        "bucket string, object_key string, first_at timestamp_ntz, last_at timestamp_ntz,"
        " records bigint, dt string"
    )
    return DayTable(spark, lake.path("trigger_bursts"), schema, ["bucket"])


def group_bursts(
    notices: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each file's notifications into bursts. A late notification can merge two bursts."""
    process_batch = _make_log_batch_handler(
        lake, trigger_bursts_table, F.col("dt"), trigger_bursts
    )
    return start_batch_stream(notices, process_batch, lake, "trigger_bursts", interval)


def _make_log_batch_handler(
    lake: Lake,
    table_factory: Callable[[SparkSession, Lake], DayTable],
    partition_date: Column,
    aggregate: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Build a batch handler that logs new records and re-aggregates the affected partitions.

    The log is partitioned by ``partition_date`` and deduplicates notifications across all batches.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        table = table_factory(batch.sparkSession, lake)
        log_table = DayTable(
            table.spark, f"{table.path}_log", _RECORDS_SCHEMA, ["notice_id"]
        )
        accepted = accepted_records(batch, lake.key_pattern)
        records = materialize(accepted.withColumn("dt", partition_date), "records")
        logged_records = log_table.append_new(
            records, distinct_days(records), ["notice_id", "record_index"]
        )
        table.replace_days(aggregate(logged_records))

    return process_batch
