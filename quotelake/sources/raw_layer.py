"""The raw layer: bars as ingested, partitioned by day.

The schema is extensible: known columns come first, then extra vendor columns, then two ID columns.
``quote_id`` preserves the original write order of imported rows; directly loaded bars have none
and sort after them. ``arrival_id`` identifies the delivery that a bar came from, if any.

Partitions may also contain files from external producers, under any name not starting with ``_``
or ``.``.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quotelake.errors import SchemaError
from quotelake.functions.dates import date_parts, day_label
from quotelake.functions.text import DAY_FILE_NAME
from quotelake.operators.normalize import (
    cast_measures,
    fill_missing_dt,
    order_columns,
    refined_names,
    to_local_timestamp,
    cast_columns,
)
from quotelake.operators.skew import salted_join
from quotelake.operators.union import union_batches
from quotelake.runtime import storage
from quotelake.runtime.session import overrides
from quotelake.schemas import PRICE_NAMES, RAW_ID_TYPES, RAW_TYPES, to_ddl
from quotelake.sources.date_index import record_dates
from quotelake.sources.day_table import DayTable, empty_table, in_days
from quotelake.sources.parquet import decode_partition_column, save_partitions
from quotelake.sources.raw_files import SPARK_FILE_PREFIX, scan_files

RAW_ORDER = ("ticker", "date", "quote_id")

_BAR = ["ticker", "date"]
_CONFIRMATIONS = "ticker string, date timestamp_ntz, arrival_id bigint, dt string"
_STORED_TYPES = RAW_TYPES | RAW_ID_TYPES
_RAW_NAMES = {refined: raw for raw, refined in PRICE_NAMES.items()}

# The write order of rows from external files is their day, then their row index in the file.
_FILE_POSITION = "shiftleft(bigint(zeroifnull(unix_date(try_cast(dt AS date)))), 32) + _metadata.row_index"


def with_write_order(raw: DataFrame) -> DataFrame:
    """Add ``write_order``, a numeric sort key for rows with the same ticker and day."""
    # Rows without an ID sort last, by time of day, using the top of the bigint range.
    midnight = "CAST(to_date(date) AS timestamp_ntz)"
    fallback_order = (
        f"{2**63 - 86_400_000_000} + timestampdiff(MICROSECOND, {midnight}, date)"
    )
    return raw.withColumn(
        "write_order", F.expr(f"coalesce(quote_id, {fallback_order})")
    )


class RawLayer(DayTable):
    """The raw layer at ``path``. Writes files sorted by ticker and date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, to_ddl(_STORED_TYPES), RAW_ORDER)
        self._versions = f"{path}_versions"
        self._confirmations = DayTable(spark, f"{path}_confirmed", _CONFIRMATIONS, _BAR)

    def read_input(self, input_path: str) -> DataFrame:
        """Read a single file or directory, which must be inside the raw layer."""
        path = storage.qualify_path(self.spark, input_path)
        if not f"{path}/".startswith(f"{storage.qualify_path(self.spark, self.path)}/"):
            raise ValueError(
                f"the input {input_path} lies outside the raw layer {self.path}"
            )
        return self._read([path] if storage.exists(self.spark, path) else [])

    def import_quotes(self, raw_quotes: DataFrame) -> None:
        """Write a flat table of raw quotes to day partitions, keeping duplicate and undated rows."""
        rows = fill_missing_dt(_conform(raw_quotes, "monotonically_increasing_id()"))
        self.replace_days(rows)
        record_dates(self, rows)

    def replace_day_files(self, bars: DataFrame, days: Collection[str]) -> None:
        """Make ``bars`` the whole content of their ``days``, each as one ``quotes.parquet``.

        That is the key which other programs expect. It takes one task to write a day.
        """
        self.recover()
        rows = (
            _to_storage_schema(bars)
            .repartition("dt")
            .sortWithinPartitions("dt", *RAW_ORDER)
        )
        with overrides(self.spark, {"spark.sql.files.maxRecordsPerFile": 0}):
            save_partitions(rows, self.path, ["dt"])
        for folder in self._folders(days):
            names = storage.list_names(self.spark, folder)
            (part_file,) = (
                name for name in names if name.startswith(SPARK_FILE_PREFIX)
            )
            storage.rename(
                self.spark, f"{folder}/{part_file}", f"{folder}/{DAY_FILE_NAME}"
            )

    def merge(
        self,
        bars: DataFrame,
        days: Collection[str],
        mispartitioned_days: Collection[str] = (),
    ) -> None:
        """Upsert bars into the partitions for ``days``, matching on ticker and timestamp.

        Matching rows are also removed from ``mispartitioned_days``. A bar never overwrites one
        that was written or confirmed by a later delivery.
        """

        def upsert(existing_rows: DataFrame) -> DataFrame:
            updates = _to_storage_schema(bars)
            if "arrival_id" in bars.columns:
                with_latest_arrival = updates.join(
                    self.held_arrivals(existing_rows, days), _BAR, "left"
                )
                updates = with_latest_arrival.filter(
                    "_held IS NULL OR _held <= arrival_id"
                ).drop("_held")
            join_day = F.when(
                in_days(mispartitioned_days), day_label("date")
            ).otherwise(F.col("dt"))
            keyed_rows = existing_rows.withColumn("_dt", join_day)
            update_keys = updates.selectExpr(*_BAR, "dt AS _dt")
            unmatched_rows = salted_join(
                keyed_rows, update_keys, [*_BAR, "_dt"], ["quote_id"], "left_anti"
            )
            return union_batches([unmatched_rows.drop("_dt"), updates])

        self.rewrite_days(
            {*days, *mispartitioned_days}, upsert, may_empty=mispartitioned_days
        )

    def held_arrivals(
        self, existing_rows: DataFrame, days: Collection[str]
    ) -> DataFrame:
        """Return the latest arrival ID that wrote or confirmed each bar in ``days``, as ``_held``."""
        arrivals = union_batches(
            [existing_rows.select(*_BAR, "arrival_id"), self._confirmations.read(days)]
        )
        non_null_arrivals = arrivals.filter("arrival_id IS NOT NULL")
        return non_null_arrivals.groupBy(*_BAR).agg(F.max("arrival_id").alias("_held"))

    def confirm(self, bars: DataFrame, days: Collection[str]) -> None:
        """Record in ``PATH_confirmed`` that these deliveries match the stored bars."""
        key_columns = [*_BAR, "arrival_id"]
        self._confirmations.append_new(
            bars.select(*key_columns, "dt"), days, key_columns
        )

    @contextmanager
    def replacement(self) -> Iterator["RawLayer"]:
        """Yield an empty staging layer that replaces this one if the block exits without error.

        The previous layer is archived as ``before`` in a directory under ``PATH_versions``.
        """
        self.recover()
        version_path = f"{self._versions}/{uuid4().hex}"
        yield RawLayer(self.spark, f"{version_path}/after")
        if storage.exists(self.spark, self.path):
            storage.rename(self.spark, self.path, f"{version_path}/before")
        storage.rename(self.spark, f"{version_path}/after", self.path)

    def recover(self) -> None:
        """Finish any ``replacement`` interrupted between its renames, then replay the journal."""
        for name in storage.list_names(self.spark, self._versions):
            if storage.list_names(self.spark, f"{self._versions}/{name}") == [
                "after",
                "before",
            ]:
                storage.rename(self.spark, f"{self._versions}/{name}/after", self.path)
        super().recover()

    def _write(self, rows: DataFrame, **how: bool) -> None:
        super()._write(_to_storage_schema(rows), **how)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        scans = scan_files(self.spark, self.path, folders)
        if not scans:
            return empty_table(self.spark, self.schema)
        return decode_partition_column(
            union_batches([_conform(scan, _FILE_POSITION) for scan in scans])
        )


def _conform(rows: DataFrame, default_id_expr: str) -> DataFrame:
    """Rename and cast quotes to the raw schema. Raises on missing or colliding required columns."""
    names = refined_names(rows.columns)
    if "quote_id" not in names:
        rows, names = rows.selectExpr("*", default_id_expr), [*names, "quote_id"]
    renames = dict(_RAW_NAMES)
    if "trade_date" in names:
        renames.update(trade_date="date", date="vendor_date")
    renamed_rows = rows.toDF(*(renames.get(name, name) for name in names))
    derived_columns = {"dt": day_label("date"), **date_parts("date")}
    with_dates = renamed_rows.withColumn(
        "date", to_local_timestamp(renamed_rows, "date")
    ).withColumns(
        {name: value for name, value in derived_columns.items() if name not in names}
    )
    return cast_columns(cast_measures(with_dates), _STORED_TYPES)


def _to_storage_schema(bars: DataFrame) -> DataFrame:
    """Standardize column order and types so that all partitions have compatible schemas."""
    if "dt" not in bars.columns:
        raise SchemaError("missing columns: dt")
    extra_columns = sorted(bars.columns - _STORED_TYPES.keys())
    numeric_columns = [
        name
        for name in extra_columns
        if isinstance(bars.schema[name].dataType, NumericType)
    ]
    typed_bars = cast_columns(
        bars, _STORED_TYPES | dict.fromkeys(numeric_columns, "double")
    )
    return order_columns(typed_bars, [*RAW_TYPES, *extra_columns, *RAW_ID_TYPES])
