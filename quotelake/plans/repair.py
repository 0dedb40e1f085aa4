"""Rewrite daily files with nanosecond timestamps, which Spark and other engines cannot read.

An audit is a dry run: ``converted`` means that a repair would rewrite the file.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.days import check_bounds
from quotelake.functions.dates import EPOCH
from quotelake.functions.text import DAY_FILE_NAME, RAW_PREFIX
from quotelake.operators.inventory import FILE_KEY, day_files, select_files
from quotelake.operators.union import union_batches
from quotelake.runtime.scratch import materialize
from quotelake.runtime.tasks import map_files, ensure_parallelism
from quotelake.sources.object_store import ObjectStore
from quotelake.sources.stored_files import (
    READ_ERRORS,
    to_parquet_bytes,
    type_family,
    read_file,
)

log = logging.getLogger(__name__)

# Per-file statuses.
CONVERTED = "converted"
SKIPPED = "skipped_no_ns"
FAILED = "failed"
_STATUSES = (CONVERTED, SKIPPED, FAILED)

_OUTCOMES = (
    "bucket string, object_key string, key_day date, status string, columns array<string>,"
    " error string"
)
_COLUMNS = "bucket string, object_key string, column_name string, zoned boolean, ticks array<long>"


@dataclass(frozen=True)
class Selection:
    """Filters for the daily files to process. ``max_files`` is per bucket; 0 means no limit."""

    prefix: str = RAW_PREFIX
    first_day: date | None = None
    last_day: date | None = None
    max_files: int = 0
    file_name: str = DAY_FILE_NAME

    def __post_init__(self) -> None:
        check_bounds(self.first_day, self.last_day)

    def scanned(self, objects: DataFrame) -> DataFrame:
        """Return the daily files at any depth under the prefix."""
        return day_files(objects, self.prefix, self.file_name, nested=True)

    def matched(self, objects: DataFrame) -> DataFrame:
        """Return the scanned files within the date range, up to ``max_files`` per bucket."""
        return select_files(
            self.scanned(objects), self.first_day, self.last_day, self.max_files
        )


ALL_FILES = Selection()


@dataclass(frozen=True)
class RepairReport:
    """The result for each matched file (``outcomes``) and the counts per bucket."""

    outcomes: DataFrame
    by_bucket: DataFrame
    totals: dict[str, int]
    mode: str


def nanos_to_micros(content: bytes) -> bytes | None:
    """Cast a Parquet file's top-level nanosecond timestamps to micros, truncating toward zero.

    Preserves time zones, metadata and other columns. Returns None if there is nothing to convert.
    """
    table = original = read_file(content)
    for index, field in enumerate(table.schema):
        if type_family(field.type) == "timestamp_ns":
            micros_field = field.with_type(pa.timestamp("us", field.type.tz))
            table = table.set_column(
                index, micros_field, table[index].cast(micros_field.type, safe=False)
            )
    return None if table is original else to_parquet_bytes(table)


def converted_values(objects: DataFrame, selection: Selection = ALL_FILES) -> DataFrame:
    """Preview the converted values of the nanosecond columns without modifying any object.

    ``moment`` is the value as a timestamp, in UTC if the column is ``zoned``.
    """

    def read_nanosecond_columns(file: dict) -> Iterator[dict]:
        with suppress(*READ_ERRORS):
            yield from _timestamp_columns(
                file, read_file(file["content"]), "timestamp_ns"
            )

    files = selection.matched(ensure_parallelism(objects)).filter("key_day IS NOT NULL")
    values = _explode_timestamps(
        map_files(files, read_nanosecond_columns, _COLUMNS), "tick div 1000"
    )
    return values.selectExpr(
        "*", f"timestampadd(MICROSECOND, epoch_micros, {EPOCH}) AS moment"
    )


def audit_raw_files(
    objects: DataFrame, selection: Selection = ALL_FILES
) -> RepairReport:
    """Dry-run the repair on a DataFrame of objects with a ``content`` column."""

    def audit_file(file: dict) -> Iterator[dict]:
        yield _inspect(file, lambda: file["content"])

    files = selection.matched(ensure_parallelism(objects)).select(
        *FILE_KEY, "key_day", "content"
    )
    outcomes = materialize(map_files(files, audit_file, _OUTCOMES), "audit")
    return _build_report(objects, selection.scanned(objects), outcomes, "DRY-RUN")


def repair_raw_files(
    store: ObjectStore,
    buckets: DataFrame,
    selection: Selection = ALL_FILES,
    apply: bool = False,
    backup_prefix: str | None = None,
) -> RepairReport:
    """Audit the daily files in ``buckets`` and, if ``apply`` is set, rewrite them in place.

    With ``backup_prefix``, each original is first copied to ``BACKUP_PREFIX/KEY`` in its bucket.
    A file that cannot be read, backed up or written is counted as failed and left unchanged.
    """
    backup_prefix = (backup_prefix or "").strip("/")
    if f"{backup_prefix}/".startswith(f"{selection.prefix.strip('/')}/"):
        raise ValueError("the backup prefix lies inside the scanned prefix")

    def audit_file(file: dict) -> Iterator[dict]:
        yield _inspect(file, lambda: store.read(file["bucket"], file["object_key"]))

    def repair_file(file: dict) -> Iterator[dict]:
        try:
            if file["status"] == CONVERTED:
                _rewrite(store, file["bucket"], file["object_key"], backup_prefix)
        except READ_ERRORS as error:
            file = _failed_outcome(file, error)
        yield file

    objects = materialize(store.list_objects(buckets, selection.prefix), "listing")
    # Materialize the audit before modifying any file, so a retried task reports the same result.
    outcomes = materialize(
        map_files(
            selection.matched(ensure_parallelism(objects)), audit_file, _OUTCOMES
        ),
        "audit",
    )
    if apply:
        outcomes = materialize(
            map_files(ensure_parallelism(outcomes), repair_file, _OUTCOMES), "repair"
        )
    return _build_report(
        buckets, selection.scanned(objects), outcomes, "APPLY" if apply else "DRY-RUN"
    )


def repaired_values(store: ObjectStore, outcomes: DataFrame) -> DataFrame:
    """Read the converted columns back from the store: one row per file, column and row index."""

    def read_converted_columns(file: dict) -> Iterator[dict]:
        table = read_file(store.read(file["bucket"], file["object_key"]))
        columns = _timestamp_columns(file, table, "timestamp")
        return (
            column for column in columns if column["column_name"] in file["columns"]
        )

    converted = ensure_parallelism(outcomes.filter(F.col("status") == CONVERTED))
    return _explode_timestamps(
        map_files(converted, read_converted_columns, _COLUMNS), "tick"
    )


def _timestamp_columns(file: dict, table: pa.Table, kind: str) -> Iterator[dict]:
    for field, column in zip(table.schema, table.columns):
        if pa.types.is_timestamp(field.type) and type_family(field.type) == kind:
            ticks = column.cast(pa.int64()).to_pylist()
            has_timezone = field.type.tz is not None
            yield {
                **file,
                "column_name": field.name,
                "zoned": has_timezone,
                "ticks": ticks,
            }


def _explode_timestamps(columns: DataFrame, micros_expr: str) -> DataFrame:
    return columns.selectExpr("*", "posexplode(ticks) AS (at, tick)").selectExpr(
        *FILE_KEY,
        "column_name",
        "bigint(at) AS row_index",
        f"{micros_expr} AS epoch_micros",
        "zoned",
    )


def _failed_outcome(file: dict, error: object) -> dict:
    return {**file, "status": FAILED, "columns": None, "error": str(error)}


def _inspect(file: dict, read_content: Callable[[], bytes]) -> dict:
    if file["key_day"] is None:
        return _failed_outcome(file, "the key names an impossible day")
    try:
        schema = read_file(read_content()).schema
    except READ_ERRORS as error:
        return _failed_outcome(file, error)
    columns = [
        field.name for field in schema if type_family(field.type) == "timestamp_ns"
    ]
    return {**file, "status": CONVERTED if columns else SKIPPED, "columns": columns}


def _rewrite(store: ObjectStore, bucket: str, key: str, backup_prefix: str) -> None:
    original = store.read(bucket, key)
    repaired = nanos_to_micros(original)
    if repaired is None:
        # A previous task attempt already converted this file; do not overwrite its backup.
        return
    if backup_prefix:
        store.write(bucket, f"{backup_prefix}/{key}", original)
    store.write(bucket, key, repaired)


def _build_report(
    buckets: DataFrame, scanned: DataFrame, outcomes: DataFrame, mode: str
) -> RepairReport:
    entries = [
        buckets.select("bucket"),
        scanned.select("bucket", "key_dt"),
        outcomes.select("bucket", "status"),
    ]
    count_exprs = [
        F.count("key_dt").alias("scanned"),
        F.count("status").alias("matched"),
        *(F.expr(f"count_if(status = '{status}') AS {status}") for status in _STATUSES),
    ]
    files = union_batches(entries)
    totals = files.agg(*count_exprs).first().asDict()
    log.info("%s: %s", mode, totals)
    by_bucket = (
        files.groupBy("bucket").agg(*count_exprs).withColumn("mode", F.lit(mode))
    )
    return RepairReport(outcomes, by_bucket, totals, mode)
