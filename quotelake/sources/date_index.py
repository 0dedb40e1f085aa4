"""Index of the dates contained in each daily partition of a table, used for partition pruning.

A row's date need not match its partition. The index is a small file in the table directory and is
only a cache: a partition is scanned if it is new, if its modification time has changed, or if the
caller requests it. On stores without directory modification times, an external change to a
partition is only picked up when that day is refined.
"""

import json
from collections.abc import Collection, Mapping
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import SchemaError
from quotelake.functions.dates import day_label
from quotelake.runtime import storage
from quotelake.sources.day_table import DayTable, collect_per_day
from quotelake.sources.parquet import NULL_FOLDER

_INDEX_FILE = "_dates.json"


class DateIndex:
    """Index of the ``dates`` in each readable partition, with read errors in ``problems``."""

    def __init__(self, table: DayTable, scan_anew: Collection[str] = ()):
        mtimes = table.folder_times()
        cached = _load(table)
        self.problems: dict[str, str] = {}
        self.dates: dict[str, list[str]] = {
            day: dates
            for day, (mtime, dates) in cached.items()
            if mtimes.get(day) == mtime and day not in scan_anew
        }
        self._scan(table, sorted(mtimes.keys() - self.dates))
        if (
            current := {day: [mtimes[day], dates] for day, dates in self.dates.items()}
        ) != cached:
            # Saving is best effort, so jobs with read-only access can still use the index.
            with suppress(Py4JJavaError):
                _save(table, current)

    def holding(self, dates: Collection[str]) -> set[str]:
        """Return the partitions that contain, or are named after, any of ``dates``."""
        targets = set(dates)
        return targets | {
            day for day, stored in self.dates.items() if not targets.isdisjoint(stored)
        }

    def _scan(self, table: DayTable, days: list[str]) -> None:
        """Scan the partitions in one read, bisecting on failure to isolate unreadable ones."""
        try:
            dates_by_partition = _dates_by_folder(table.read(days)) if days else {}
            self.dates |= {day: dates_by_partition.get(day, []) for day in days}
        except (SchemaError, PySparkException, Py4JJavaError) as error:
            if len(days) == 1:
                self.problems[days[0]] = str(error).partition("\n\tat ")[0]
            else:
                self._scan(table, days[: len(days) // 2])
                self._scan(table, days[len(days) // 2 :])


def record_dates(table: DayTable, df: DataFrame) -> None:
    """Update the index from ``df``, which must be the full contents of newly written partitions."""
    mtimes = table.folder_times()
    updates = _dates_by_folder(df)
    _save(
        table,
        _load(table)
        | {day: [mtimes.get(day), dates] for day, dates in updates.items()},
    )


def _dates_by_folder(df: DataFrame) -> dict[str, list[str]]:
    by_partition = df.groupBy(F.coalesce("dt", F.lit(NULL_FOLDER)))
    dates_table = collect_per_day(
        by_partition.agg(F.sort_array(F.collect_set(day_label("date"))))
    )
    return dict(zip(*(column.to_pylist() for column in dates_table.columns)))


def _load(table: DayTable) -> dict[str, list]:
    # Treat a missing or partially written index as empty so that it is rebuilt.
    with suppress(Py4JJavaError, ValueError):
        return json.loads(storage.read_text(table.spark, f"{table.path}/{_INDEX_FILE}"))
    return {}


def _save(table: DayTable, entries: Mapping[str, list]) -> None:
    storage.write_text(table.spark, f"{table.path}/{_INDEX_FILE}", json.dumps(entries))
