"""Parquet tables partitioned by day, with partition-level updates. No concurrent writers."""

import json
from collections.abc import Callable, Collection, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import QuoteLakeError
from quotelake.functions import string_literal
from quotelake.operators.dedup import HAS_KEY
from quotelake.runtime import storage
from quotelake.sources.parquet import (
    day_folders,
    parse_day_folder,
    decode_partition_column,
    listing,
    encode_partition_column,
    write_partitions,
)

# Over 270 years of daily partitions. Guards against partitioning on a corrupt date column.
MAX_DAY_FOLDERS = 100_000

# Readers skip names that start with an underscore.
_JOURNAL = "_journal"
_PENDING = "_PENDING"
_APPLIED = "_APPLIED"
_EMPTIED = "_EMPTIED"


def collect_per_day(rows: DataFrame) -> pa.Table:
    """Collect a DataFrame with one row per day, raising if it exceeds ``MAX_DAY_FOLDERS`` rows."""
    days = rows.limit(MAX_DAY_FOLDERS + 1).toArrow()
    if days.num_rows > MAX_DAY_FOLDERS:
        raise QuoteLakeError(
            f"the rows would need more than {MAX_DAY_FOLDERS} day folders"
        )
    return days


def distinct_days(rows: DataFrame) -> list[str]:
    """Return the sorted distinct ``dt`` values in ``rows``."""
    return sorted(collect_per_day(rows.select("dt").distinct())["dt"].to_pylist())


def bar_days(bars: DataFrame) -> list[str]:
    """Return the sorted distinct dates of the bars that have a ticker."""
    days = bars.filter(HAS_KEY).select(F.to_date("date").alias("day")).distinct()
    return sorted(map(str, collect_per_day(days)["day"].to_pylist()))


def in_days(days: Collection[str]) -> Column:
    """Build a predicate that matches rows whose ``dt`` is in ``days``."""
    return F.expr(
        f"dt IN ({', '.join(map(string_literal, days))})" if days else "false"
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


class DayTable:
    """A table partitioned as ``path/dt=DAY/`` whose files are sorted by ``sort_by``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sort_by: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sort_by = sort_by

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only ``days`` without listing other partitions. Skips missing days."""
        return self._read(self._folders(days))

    def folder_times(self) -> dict[str, int]:
        """Return the time a file was last added to or removed from each day partition."""
        mtimes = storage.modification_times(self.spark, self.path)
        return {
            day: mtime
            for name, mtime in mtimes.items()
            if (day := parse_day_folder(name)) is not None
        }

    def append_new(
        self, rows: DataFrame, days: Collection[str], key_columns: list[str]
    ) -> DataFrame:
        """Append rows whose key is not yet in ``days``; return the existing and appended rows."""
        self.recover()
        existing_rows = self.read(days)
        new_rows = rows.join(existing_rows, key_columns, "left_anti")
        self._write(new_rows, append=True)
        return existing_rows.unionByName(new_rows)

    def replace_days(self, rows: DataFrame, across_files: bool = False) -> None:
        """Overwrite the day partitions present in ``rows``, which must not derive from this table.

        ``across_files`` extends the sort order across all files of a large partition.
        """
        self.recover()
        self._write(rows, across_files=across_files)

    def rewrite_days(
        self,
        days: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        may_empty: Collection[str] = (),
    ) -> None:
        """Apply ``transform`` to the rows of ``days`` and overwrite the partitions in its result.

        Partition overwrites are not atomic and the existing rows have no backup, so the result is
        first staged in a journal, which ``recover`` replays after an interrupted overwrite.
        A partition in ``may_empty`` that ends up with no rows is archived to ``PATH_emptied``.
        """
        self.recover()
        folders = self._folders(days)
        rows = transform(self._read(folders))
        if not folders:
            self._write(rows)
            return
        journal_entry = storage.ManagedFolder(
            self.spark, f"{self.path}/{_JOURNAL}/{uuid4().hex}"
        )
        rows.write.parquet(f"{journal_entry.path}/rows")
        if may_empty:
            emptied_days = set(may_empty) - set(
                distinct_days(self.spark.read.parquet(f"{journal_entry.path}/rows"))
            )
            storage.write_text(
                self.spark,
                f"{journal_entry.path}/{_EMPTIED}",
                json.dumps(sorted(emptied_days)),
            )
        storage.touch(self.spark, f"{journal_entry.path}/{_PENDING}")
        self._apply(journal_entry.path)
        journal_entry.remove()

    def recover(self) -> None:
        """Replay any pending journal entries left by an interrupted rewrite."""
        journal_path = f"{self.path}/{_JOURNAL}"
        for name in storage.list_names(self.spark, journal_path):
            if storage.exists(self.spark, f"{journal_path}/{name}/{_PENDING}"):
                self._apply(f"{journal_path}/{name}")

    def _apply(self, entry_path: str) -> None:
        self._write(self.spark.read.parquet(f"{entry_path}/rows"))
        if storage.exists(self.spark, f"{entry_path}/{_EMPTIED}"):
            archive_path = f"{self.path}_emptied/{uuid4().hex}"
            emptied_days = json.loads(
                storage.read_text(self.spark, f"{entry_path}/{_EMPTIED}")
            )
            for folder in self._folders(emptied_days):
                storage.rename(
                    self.spark, folder, archive_path + folder.removeprefix(self.path)
                )
        storage.rename(
            self.spark, f"{entry_path}/{_PENDING}", f"{entry_path}/{_APPLIED}"
        )

    def _folders(self, days: Collection[str] | None) -> list[str]:
        if not storage.exists(self.spark, self.path):
            return []
        if days is None:
            return [self.path]
        folders = day_folders(self.spark, self.path)
        return [f"{self.path}/{folders[day]}" for day in sorted(folders.keys() & days)]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        with listing(self.spark):
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            return decode_partition_column(reader.parquet(*folders))

    def _write(self, rows: DataFrame, **how: bool) -> None:
        write_partitions(
            encode_partition_column(rows), self.path, ["dt"], self.sort_by, **how
        )
