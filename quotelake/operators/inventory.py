"""Object store inventory: list day files, find missing days and reconcile event notifications."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.days import check_bounds
from quotelake.functions.dates import days_between, parse_day
from quotelake.functions.text import (
    DAY_FILE_NAME,
    RAW_PREFIX,
    day_file_pattern,
    extract_day_from_key,
)
from quotelake.operators.notices import accepted_records
from quotelake.operators.skew import slice_skewed_groups, with_running_totals
from quotelake.runtime.scratch import materialize

FILE_KEY = ["bucket", "object_key"]

# Up to this limit, Spark applies a per-group top-N filter in each task before the shuffle.
_PRE_SHUFFLE_LIMIT = 1000


def day_files(
    objects: DataFrame,
    prefix: str = RAW_PREFIX,
    file_name: str = DAY_FILE_NAME,
    nested: bool = False,
) -> DataFrame:
    """Return the objects whose key matches the pattern for daily quote files.

    ``key_dt`` is the date string from the key, and ``key_day`` the parsed date, or null if invalid.
    """
    pattern = day_file_pattern(prefix, nested, file_name)
    # A plain prefix filter can be pushed down to the Parquet reader to skip row groups.
    under_prefix = objects.filter(
        F.col("object_key").startswith(f"{prefix.strip('/')}/")
    )
    return (
        under_prefix.withColumn("key_dt", extract_day_from_key("object_key", pattern))
        .filter("key_dt IS NOT NULL")
        .withColumn("key_day", parse_day("key_dt"))
    )


def select_files(
    files: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    max_files: int = 0,
) -> DataFrame:
    """Keep day files within the inclusive bounds, then each bucket's first ``max_files`` by key.

    A limit of 0 keeps all files. Files with invalid dates pass the date filter so they are reported.
    """
    check_bounds(first_day, last_day)
    day = F.col("key_day")
    if first_day:
        files = files.filter(day.isNull() | (day >= first_day))
    if last_day:
        files = files.filter(day.isNull() | (day <= last_day))
    if max_files <= 0:
        return files
    if max_files <= _PRE_SHUFFLE_LIMIT:
        row_number = F.row_number().over(
            Window.partitionBy("bucket").orderBy("object_key")
        )
        ranked = files.withColumn("place", row_number)
    else:
        sliced = slice_skewed_groups(files, ["bucket"], ["object_key"])
        ranked = with_running_totals(
            sliced, ["bucket"], ["object_key"], {"place": F.lit(1)}
        )
    return ranked.filter(F.col("place") <= max_files).select(*files.columns)


def missing_days(
    objects: DataFrame, prefix: str = RAW_PREFIX, file_name: str = DAY_FILE_NAME
) -> DataFrame:
    """Return the missing weekdays between each bucket's first and last non-empty day file.

    ``buckets_with_day`` counts the buckets that do have the day; zero suggests a holiday.
    """
    files = day_files(objects, prefix, file_name)
    valid_files = files.filter("key_day IS NOT NULL AND length(content) > 0")
    # Materialize because both branches below use this, and computing it scans all file contents.
    present_days = materialize(
        valid_files.select("bucket", "key_day").distinct(), "day-files"
    )
    next_day = F.lead("key_day").over(Window.partitionBy("bucket").orderBy("key_day"))
    gap_days = days_between(F.date_add("key_day", 1), F.date_sub("next_day", 1))
    missing = (
        present_days.withColumn("next_day", next_day)
        .select("bucket", F.explode(gap_days).alias("key_day"))
        .filter("weekday(key_day) < 5")
    )
    bucket_counts = F.broadcast(present_days.groupBy("key_day").count())
    return missing.join(bucket_counts, "key_day", "left").selectExpr(
        "bucket", "key_day AS missing_day", "coalesce(count, 0) AS buckets_with_day"
    )


def reconcile_arrivals(
    objects: DataFrame,
    notifications: DataFrame,
    prefix: str = RAW_PREFIX,
    file_name: str = DAY_FILE_NAME,
) -> DataFrame:
    """Reconcile day files with their notification records and report mismatches in ``status``."""
    notified_files = (
        accepted_records(notifications, day_file_pattern(prefix, file_name=file_name))
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("records"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    files = day_files(objects, prefix, file_name).select(*FILE_KEY, "modified_at")
    return files.join(notified_files, FILE_KEY, "full").selectExpr(
        *FILE_KEY,
        "coalesce(records, 0) AS records",
        "last_received_at",
        "modified_at",
        """CASE
            WHEN modified_at IS NULL THEN 'no_file'
            WHEN last_received_at IS NULL THEN 'unannounced'
            WHEN last_received_at < modified_at THEN 'stale'
            ELSE 'ok'
        END AS status""",
    )
