"""Directory layout of the data lake."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import quoted
from quotelake.functions.text import DAY_FILE_NAME, RAW_PREFIX, day_file_pattern
from quotelake.runtime.scratch import scratch_path
from quotelake.schemas import DEFAULT_DATABASE, DEFAULT_TABLE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Storage paths of a lake's layers and the catalog name of its refined table.

    ``by_ticker`` also partitions the refined layer by ticker. This suits a few dozen tickers;
    a large universe would produce millions of single-row files.

    The raw layer is stored under ``raw_prefix``. An event notification applies to it if the object
    key ends in ``file_name``, where ``*`` is a wildcard and ``|`` separates alternatives.
    """

    root: str
    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE
    by_ticker: bool = False
    raw_prefix: str = RAW_PREFIX
    file_name: str = DAY_FILE_NAME

    def __post_init__(self) -> None:
        if not self.root.strip("/ "):
            raise ValueError("a lake needs a root folder")
        if not all(part.strip(". ") for part in self.raw_prefix.strip("/").split("/")):
            raise ValueError("the raw prefix must name a folder inside the lake")

    def path(self, *parts: str) -> str:
        """Join ``parts`` onto the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw(self) -> str:
        return self.path(self.raw_prefix.strip("/"))

    @property
    def key_pattern(self) -> str:
        return day_file_pattern(self.raw_prefix, file_name=self.file_name)

    @property
    def refined(self) -> str:
        return self.path("refined")

    @property
    def indicators(self) -> str:
        return self.path("indicators")

    @property
    def table_name(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.table)}"

    @property
    def refined_partitions(self) -> list[str]:
        return ["dt", "ticker", "dataset"] if self.by_ticker else ["dt", "dataset"]

    def run_path(self, *parts: str) -> str:
        """Return a unique output path for a run, timestamped so that runs sort chronologically."""
        return self.path(
            *parts, f"run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )

    def quarantine(self, name: str, rows: DataFrame) -> int:
        """Write rejected input rows under ``quarantine/NAME`` and return the row count."""
        return _write_quarantine(rows, self.run_path("quarantine", name))

    def report(self, name: str, rows: DataFrame) -> int:
        """Write findings that need review under ``reports/NAME`` and return the row count."""
        return _write_quarantine(rows, self.run_path("reports", name))


def _write_quarantine(rows: DataFrame, path: str) -> int:
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    if row_count := observation.get["rows"]:
        log.warning("%d rows written to %s", row_count, path)
    return row_count


def scratch_lake(spark: SparkSession) -> Lake:
    """Return an empty lake in scratch space with a unique table name."""
    return Lake(
        scratch_path(spark, "lake"), table=f"{DEFAULT_TABLE}_{uuid4().hex[:12]}"
    )
