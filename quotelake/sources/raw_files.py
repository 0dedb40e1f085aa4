"""Scan raw layer data files written by Spark or by external producers.

Files named ``part-*`` come from Spark and are read with a merged schema. Other files vary in column
names and types, so their footers are inspected on executors and they are read grouped by schema.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotelake.errors import SchemaError
from quotelake.runtime.tasks import map_files
from quotelake.sources.parquet import listing
from quotelake.sources.stored_files import READ_ERRORS, type_family

SPARK_FILE_PREFIX = "part-"

_BACKFILL_HINT = "backfill its day"
_REPAIR_HINT = "run the timestamp repair"


def scan_files(spark: SparkSession, root: str, paths: Sequence[str]) -> list[DataFrame]:
    """Return DataFrames, each with ``dt``, covering all files in the day partitions at ``paths``.

    Raises on an unreadable file so that a partition rewrite cannot silently drop its rows.
    """
    if not paths:
        return []
    with listing(spark):
        file_uris = spark.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        ).inputFiles()
        files = [unquote(uri) for uri in file_uris if "/dt=" in unquote(uri)]
        external_files = [
            file for file in files if not _basename(file).startswith(SPARK_FILE_PREFIX)
        ]
        scans = [
            spark.read.option("basePath", root).parquet(*map(_escape_glob, group))
            for group in _group_by_schema(spark, external_files)
        ]
        if len(external_files) < len(files):
            part_file_reader = spark.read.options(
                basePath=root, pathGlobFilter=f"{SPARK_FILE_PREFIX}*"
            )
            scans.insert(0, part_file_reader.parquet(*paths, mergeSchema=True))
    return scans


def _basename(file: str) -> str:
    return file.rpartition("/")[2]


def _uri_path(file: str) -> str:
    return re.sub("^[^/]*(//[^/]*)?", "", file)


def _escape_glob(file: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", file)


def _group_by_schema(spark: SparkSession, files: Sequence[str]) -> list[list[str]]:
    if not files:
        return []
    contents = spark.read.load(list(map(_escape_glob, files)), "binaryFile").select(
        "path", "content"
    )
    file_metadata = map_files(
        contents, _describe_file, "path string, layout string, remedy string"
    )
    footers = {_uri_path(row.path): row for row in file_metadata.collect()}
    files_by_schema = defaultdict(list)
    for file in files:
        # Spark skips zero-byte files when scanning, so they have no entry.
        footer = footers.get(_uri_path(file))
        if footer is None or footer.remedy:
            raise SchemaError(
                f"cannot read {file}; {footer.remedy if footer else _BACKFILL_HINT}"
            )
        files_by_schema[footer.layout].append(file)
    return list(files_by_schema.values())


def _describe_file(file: dict) -> Iterator[dict]:
    try:
        footer = pq.ParquetFile(
            pa.BufferReader(file["content"]), coerce_int96_timestamp_unit="us"
        )
        has_ns_timestamps = any(
            type_family(field.type) == "timestamp_ns" for field in footer.schema_arrow
        )
        columns = [
            (column.path, column.physical_type, str(column.logical_type))
            for column in footer.schema
        ]
    except READ_ERRORS:
        yield {"path": file["path"], "remedy": _BACKFILL_HINT}
    else:
        hint = _REPAIR_HINT if has_ns_timestamps else None
        yield {"path": file["path"], "layout": str(columns), "remedy": hint}
