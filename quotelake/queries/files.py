"""Queries that scan, audit and repair the files stored in the small lakes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import inventory
from quotelake.operators.inventory import FILE_KEY
from quotelake.plans import repair, restore, small_lakes
from quotelake.runtime.scratch import scratch_path
from quotelake.runtime.storage import qualify_path
from quotelake.schemas import DATE_PARTS, INDICATORS, REFINED_MEASURES
from quotelake.sources import stored_files
from quotelake.sources.lake import scratch_lake
from quotelake.sources.object_store import ObjectStore
from quotelake.sources.tables import read_table

TRIAL_REPAIR = repair.Selection(
    first_day=date(2026, 3, 1), last_day=date(2026, 3, 12), max_files=5
)

DAY_FILE_KEY = r"raw/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/quotes\.parquet"


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_objects")


def _writable_copy(
    spark: SparkSession, tables_dir: str
) -> tuple[ObjectStore, DataFrame]:
    """Copy the objects to a scratch store and return the store and its distinct buckets."""
    objects = _objects(spark, tables_dir)
    store = ObjectStore(qualify_path(spark, scratch_path(spark, "objects")))
    store.store(objects)
    return store, objects.select("bucket").distinct()


def scan_raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all stored daily files into one table, normalizing column names and types."""
    quotes = small_lakes.scan_raw_history(
        _objects(spark, tables_dir), scratch_lake(spark)
    )
    return quotes.select(
        *FILE_KEY,
        "row_index",
        "trade_date",
        "dt",
        *DATE_PARTS,
        "ticker",
        *REFINED_MEASURES,
    )


def refine_stored_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine every bucket from its stored files, and return the written indicators."""
    refined = small_lakes.refine_stored_files(
        _objects(spark, tables_dir), scratch_lake(spark)
    )
    quotes = refined.filter("dataset = 'quotes'")
    return quotes.select(
        "bucket", "dt", "ticker", "trade_date", "closing_price", *INDICATORS
    )


def raw_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report column name variants, types and name collisions in the stored daily files."""
    return stored_files.schema_drift(inventory.day_files(_objects(spark, tables_dir)))


def audit_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each stored daily file as valid, unreadable or containing nanosecond timestamps."""
    outcomes = repair.audit_raw_files(_objects(spark, tables_dir)).outcomes
    changed_count = F.array_size("columns").alias("changed_columns")
    return outcomes.select(
        *FILE_KEY, F.col("key_day").alias("dt"), "status", changed_count
    )


def repair_summary(
    spark: SparkSession, tables_dir: str, selection: repair.Selection = TRIAL_REPAIR
) -> DataFrame:
    """Summarize a repair dry run per bucket, limited by date range and file count."""
    return repair.audit_raw_files(_objects(spark, tables_dir), selection).by_bucket


def repair_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair a scratch copy of the objects, with backups, and read the new timestamps back."""
    store, buckets = _writable_copy(spark, tables_dir)
    report = repair.repair_raw_files(
        store, buckets, apply=True, backup_prefix="backup/nanoseconds"
    )
    return repair.repaired_values(store, report.outcomes)


def restore_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore lost daily files in a scratch copy from vendor bars, and read them back."""
    store, buckets = _writable_copy(spark, tables_dir)
    report = restore.restore_raw_files(
        store, buckets, read_table(spark, tables_dir, "vendor_bars")
    )
    return restore.restored_bars(store, report.days)


def missing_raw_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the weekdays in each bucket that have no daily file and need a backfill."""
    return inventory.missing_days(_objects(spark, tables_dir))


MISSING_RAW_DAYS_SQL = f"""
    WITH files AS (
        SELECT bucket, try_cast(regexp_extract(object_key, '^{DAY_FILE_KEY}$', 1) AS DATE) AS day
        FROM lake_objects WHERE day IS NOT NULL AND octet_length(content) > 0
    ),
    calendar AS (
        SELECT bucket, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM files GROUP BY bucket
    )
    SELECT bucket, day AS missing_day,
           (SELECT count(*) FROM files WHERE files.day = calendar.day) AS buckets_with_day
    FROM calendar ANTI JOIN files USING (bucket, day) WHERE isodow(day) <= 5
"""
