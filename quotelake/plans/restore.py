"""Restore missing and unreadable daily files in the object store from vendor deliveries."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import days_between
from quotelake.functions.text import DAY_FILE_NAME, RAW_PREFIX
from quotelake.operators.deliveries import latest_bar_versions
from quotelake.operators.inventory import FILE_KEY, day_files
from quotelake.operators.skew import salted_join
from quotelake.runtime.scratch import materialize
from quotelake.runtime.tasks import map_files, ensure_parallelism
from quotelake.schemas import MEASURES, RAW_COLUMNS, RAW_TYPES, VENDOR_FIELDS, to_ddl
from quotelake.sources.object_store import ObjectStore
from quotelake.sources.stored_files import (
    READ_ERRORS,
    to_parquet_bytes,
    type_family,
    read_file,
)

log = logging.getLogger(__name__)

# Maps the raw layer's snake_case column names to those used in a standard daily file.
_FILE_COLUMN_NAMES = {
    "date": "Date",
    **{measure: label for label, measure in VENDOR_FIELDS.items()},
}
_BAR_TYPES = {name: RAW_TYPES[name] for name in ("ticker", "date", *MEASURES)}


@dataclass(frozen=True)
class RestoreReport:
    """``days`` has the ``bucket``, ``object_key``, ``cause`` and ``rows`` per day to restore."""

    days: DataFrame
    restored: int
    without_data: int


def restore_raw_files(
    store: ObjectStore,
    buckets: DataFrame,
    deliveries: DataFrame,
    prefix: str = RAW_PREFIX,
) -> RestoreReport:
    """Restore the missing or unreadable files between each bucket's first and last daily file.

    Each restored file contains the latest bar versions for the tickers found in the bucket's
    readable files. Days without such bars are skipped, and readable files are never modified.
    The days to restore are materialized before any write and each file is written atomically,
    so the job is safe to rerun.
    """
    objects = materialize(store.list_objects(buckets, prefix), "listing")
    files = materialize(
        _inspect(store, day_files(ensure_parallelism(objects), prefix).dropna()),
        "day-files",
    )
    days_to_restore = materialize(
        _find_days_to_restore(files, prefix.strip("/")), "lost-days"
    )

    bars = materialize(latest_bar_versions(deliveries).select(*RAW_COLUMNS), "bars")
    delivered_days = days_to_restore.join(
        F.broadcast(bars.select("dt").distinct()), "dt"
    )
    tickers = files.select("bucket", F.explode("tickers").alias("ticker")).distinct()
    target_keys = materialize(
        salted_join(tickers, delivered_days, ["bucket"], ["ticker"]), "wanted"
    )
    matched_bars = salted_join(target_keys, bars, ["ticker", "dt"], ["bucket"])

    def write_day_file(day_bars: pa.Table) -> pa.Table:
        rows = day_bars.sort_by(
            [("ticker", "ascending"), ("date", "ascending")]
        ).select(RAW_COLUMNS)
        file_key = day_bars.select(FILE_KEY)[:1]
        store.write(
            *file_key.to_pylist()[0].values(),
            to_parquet_bytes(rows.rename_columns(_FILE_COLUMN_NAMES)),
        )
        return file_key.append_column("rows", [[len(day_bars)]])

    schema = "bucket string, object_key string, rows long"
    written = materialize(
        matched_bars.groupBy(*FILE_KEY).applyInArrow(write_day_file, schema), "restored"
    )
    days = (
        days_to_restore.drop("dt").join(written, FILE_KEY, "left").fillna({"rows": 0})
    )
    counts = days.selectExpr("count_if(rows > 0)", "count_if(rows = 0)").first()
    log.info("restored %d days; %d lost days have no data", *counts)
    return RestoreReport(days, *counts)


def restored_bars(store: ObjectStore, days: DataFrame) -> DataFrame:
    """Read the restored files listed in a report back from the store."""

    def read_restored_file(day: dict) -> Iterator[dict]:
        rows = read_file(store.read(day["bucket"], day["object_key"])).rename_columns(
            RAW_COLUMNS
        )
        return (day | row for row in rows.to_pylist())

    schema = f"bucket string, object_key string, cause string, {to_ddl(_BAR_TYPES)}"
    return map_files(
        ensure_parallelism(days.filter("rows > 0")), read_restored_file, schema
    )


def _inspect(store: ObjectStore, files: DataFrame) -> DataFrame:
    """Return each file's ``tickers``, or null if unreadable. Object store errors fail the job."""

    def read_tickers(file: dict) -> Iterator[dict]:
        content = store.read(file["bucket"], file["object_key"])
        try:
            table = read_file(content)
            file["tickers"] = [
                ticker
                for field, column in zip(table.schema, table.columns)
                if field.name.strip().lower() == "ticker"
                and type_family(field.type) == "string"
                for ticker in column.cast(pa.binary()).drop_null().unique().to_pylist()
            ]
        except READ_ERRORS:
            file["tickers"] = None
        yield file

    file_tickers = map_files(
        files, read_tickers, "bucket string, key_day date, tickers array<binary>"
    )
    return file_tickers.withColumn("tickers", F.col("tickers").cast("array<string>"))


def _find_days_to_restore(files: DataFrame, prefix: str) -> DataFrame:
    date_ranges = files.groupBy("bucket").agg(
        F.min("key_day").alias("first"), F.max("key_day").alias("last")
    )
    calendar = date_ranges.select(
        "bucket", F.explode(days_between("first", "last")).alias("key_day")
    )
    existing = files.selectExpr("bucket", "key_day", "tickers IS NOT NULL AS readable")
    days_to_restore = calendar.join(existing, ["bucket", "key_day"], "left").filter(
        "readable IS NOT TRUE"
    )
    day = F.col("key_day").cast("string")
    return days_to_restore.select(
        "bucket",
        F.concat(F.lit(f"{prefix}/dt="), day, F.lit(f"/{DAY_FILE_NAME}")).alias(
            "object_key"
        ),
        F.expr("if(readable IS NULL, 'missing', 'unreadable') AS cause"),
        day.alias("dt"),
    )
