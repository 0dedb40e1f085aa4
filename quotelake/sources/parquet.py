"""Partition discovery and write helpers for Parquet tables."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotelake.runtime import storage
from quotelake.runtime.session import overrides

# Placeholder for an empty ``dt``, which Spark would otherwise write to the null partition.
_BLANK_FOLDER = "(blank)"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def encode_partition_value(day: str) -> str:
    """Return the partition value for a ``dt``, using a placeholder for the empty string."""
    return day or _BLANK_FOLDER


def parse_day_folder(folder_name: str) -> str | None:
    """Parse ``dt`` from a directory name, or return None if it is not a day partition."""
    column, _, value = unquote(folder_name).partition("=")
    return None if column != "dt" else "" if value == _BLANK_FOLDER else value


def day_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each day in a table to its partition directory name."""
    names = storage.list_names(spark, path)
    return {day: name for name in names if (day := parse_day_folder(name)) is not None}


def encode_partition_column(rows: DataFrame) -> DataFrame:
    """Replace empty ``dt`` values with the placeholder before writing."""
    return rows.replace("", _BLANK_FOLDER, "dt")


def decode_partition_column(rows: DataFrame) -> DataFrame:
    """Restore empty ``dt`` values from the placeholder after reading."""
    return rows.replace(_BLANK_FOLDER, "", "dt")


def listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure partition discovery: one task per core, not per directory; no type inference."""
    return overrides(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
                spark.sparkContext.defaultParallelism
            ),
            "spark.sql.sources.partitionColumnTypeInference.enabled": False,
            "spark.sql.hive.gatherFastStats": False,
        },
    )


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    *,
    across_files: bool = False,
    append: bool = False,
    gathered: bool = False,
) -> None:
    """Overwrite or append to the partitions present in ``rows``, leaving the others unchanged.

    Small partitions become one file and large ones are split across tasks. Each file is sorted;
    ``across_files`` also sorts across a partition's files, at the cost of a sampling pass.
    Set ``gathered`` to skip the shuffle when rows are already clustered by partition.
    """
    sort_columns = [*partition_by, *sort_by]
    if across_files:
        rows = rows.repartitionByRange(*sort_columns)
    elif not gathered:
        rows = rows.hint("rebalance", *partition_by)
    # Each file has a fixed overhead, so stop AQE coalescing many small partitions into one task.
    coalesce_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    with overrides(rows.sparkSession, coalesce_conf):
        save_partitions(
            rows.sortWithinPartitions(*sort_columns), path, partition_by, append
        )


def save_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], append: bool = False
) -> None:
    """Overwrite or append with no shuffle or sort. Suits a few partitions spread over all tasks."""
    spark = rows.sparkSession
    writer = rows.write.partitionBy(*partition_by)
    with overrides(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        if append or not storage.has_entries(spark, path):
            # A unique attempt ID avoids committing files left behind by a crashed write.
            attempt_id = uuid4().int % 2**31
            writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
                path, "append"
            )
        else:
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                path, "overwrite"
            )
