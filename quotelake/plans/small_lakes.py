"""Batch-process many small lakes, one per bucket, from a table of their stored objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS, check_lookback
from quotelake.operators.inventory import day_files
from quotelake.operators.refine import refine_quotes, union_refined
from quotelake.runtime.scratch import materialize
from quotelake.sources.lake import Lake
from quotelake.sources.parquet import save_partitions
from quotelake.sources.stored_files import decode_files, file_quotes, skipped_files


def scan_raw_history(objects: DataFrame, lake: Lake) -> DataFrame:
    """Read all daily files into one normalized DataFrame, quarantining those that fail to load."""
    decoded = materialize(decode_files(day_files(objects)), "decoded")
    lake.quarantine("day_files", skipped_files(decoded))
    return file_quotes(decoded)


def refine_stored_files(
    objects: DataFrame, lake: Lake, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Refine each daily file using its own bucket's history and return the written table.

    All buckets share one table, ``refined_buckets``, with a ``bucket`` column, because
    partitioning by bucket and day would leave only a few dozen rows per partition. Every run
    overwrites the entire table.
    """
    check_lookback(lookback_days)
    quotes = scan_raw_history(objects, lake).withColumn("dt", F.col("key_dt"))
    order_cols = ["object_key", "row_index"]
    group_cols = ["bucket"]
    refined = union_refined(
        refine_quotes(quotes, order_cols, lookback_days, group_cols), group_cols
    )
    path = lake.path("refined_buckets")
    save_partitions(refined, path, ["dataset"])
    return objects.sparkSession.read.schema(refined.schema).parquet(path)
