"""Helpers for ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.runtime.scratch import scratch_scope
from quotelake.sources.lake import Lake
from quotelake.sources.parquet import save_partitions


def start_batch_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    lake: Lake,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the lake's checkpoint for ``name``.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it
    processes all available data and stops.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_in_scratch_scope).trigger(
        **trigger
    )
    return writer.option("checkpointLocation", lake.path("checkpoints", name)).start()


def quarantine_batch(
    invalid_df: DataFrame, lake: Lake, name: str, batch_id: int
) -> None:
    """Write a batch's invalid rows to quarantine. A replayed batch overwrites its own partition."""
    tagged_df = invalid_df.withColumn("batch", F.lit(batch_id))
    save_partitions(tagged_df, lake.path("quarantine", name), ["batch"])
