"""Decode daily Parquet files from binary content, each with its own schema.

Spark's reader applies one schema to all files and rejects nanosecond timestamps. Instead, Arrow
decodes each file on an executor and returns its columns; all value parsing is left to Spark.
The input is a DataFrame of files with ``bucket``, ``object_key``, ``key_dt`` and ``content``.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import SchemaError
from quotelake.functions.dates import parse_loose_day
from quotelake.functions.numbers import parse_decimal
from quotelake.functions.text import snake_case
from quotelake.operators.normalize import (
    normalize_quotes,
    refined_names,
    duplicate_names,
)
from quotelake.runtime.tasks import (
    arrow_schema,
    iter_rows,
    map_files,
    ensure_parallelism,
)
from quotelake.schemas import REFINED_MEASURES, to_ddl

# Exceptions that Arrow raises for corrupt or non-Parquet content.
READ_ERRORS = (pa.ArrowException, OSError, UnicodeError)

_FILE_TYPES = {"bucket": "string", "object_key": "string", "key_dt": "string"}

# A decoded file is one row with an array per column. Measures may be numeric or string-typed.
_VALUE_TYPES = {
    **dict.fromkeys(("trade_date", "dt", "ticker"), "string"),
    **dict.fromkeys(REFINED_MEASURES, "double"),
    **{f"{name}_text": "string" for name in REFINED_MEASURES},
}
_DECODED_SCHEMA = to_ddl(
    {
        **_FILE_TYPES,
        "problem": "string",
        "content": "binary",
        **{name: f"array<{dtype}>" for name, dtype in _VALUE_TYPES.items()},
    }
)
_BATCH_BYTES = 1 << 20


def read_file(content: bytes) -> pa.Table:
    """Decode an entire Parquet file. A valid footer alone does not guarantee it is readable."""
    return pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Encode a table as a Snappy-compressed Parquet file."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="snappy")
    return sink.getvalue().to_pybytes()


def type_family(column_type: pa.DataType) -> str:
    """Classify an Arrow type into a broad family, such as ``integer`` or ``string``."""
    if pa.types.is_dictionary(column_type):
        return type_family(column_type.value_type)
    if pa.types.is_timestamp(column_type):
        return "timestamp_ns" if column_type.unit == "ns" else "timestamp"
    if pa.types.is_date(column_type):
        return "date"
    if pa.types.is_integer(column_type):
        return "integer"
    if pa.types.is_floating(column_type):
        return "float"
    if column_type in (pa.string(), pa.large_string(), pa.string_view()):
        return "string"
    return "other"


def _as_text(column: pa.Array) -> pa.Array:
    try:
        return column.cast(pa.string())
    except pa.ArrowException:
        return pa.nulls(len(column), pa.string())


def _as_day_text(column: pa.Array) -> pa.Array:
    if pa.types.is_timestamp(column.type):
        # Drop the time zone so that the date is computed in UTC.
        column = column.view(pa.timestamp(column.type.unit)).cast(pa.date32())
    return _as_text(column)


def _quote_columns(content: bytes) -> dict[str, pa.Array]:
    table = read_file(content)
    source_columns = {
        name: column.combine_chunks()
        for name, column in zip(refined_names(table.column_names), table.columns)
    }
    output_columns = {
        name: _as_text(source_columns[name])
        for name in ("ticker", "dt")
        if name in source_columns
    }
    output_columns["trade_date"] = _as_day_text(
        source_columns["trade_date" if "trade_date" in source_columns else "date"]
    )
    for name in source_columns.keys() & REFINED_MEASURES:
        if type_family(source_columns[name].type) in ("integer", "float"):
            output_columns[name] = source_columns[name].cast(pa.float64(), safe=False)
        else:
            output_columns[f"{name}_text"] = _as_text(source_columns[name])
    return output_columns


def _decode(file: dict) -> dict:
    try:
        return {**file, "content": None, **_quote_columns(file["content"])}
    except SchemaError as error:
        return {**file, "problem": str(error)}
    except READ_ERRORS as error:
        return {**file, "problem": f"unreadable: {error}"}


def _to_record_batch(decoded_files: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from decoded files without converting values to Python objects."""

    def build_column(field: pa.Field) -> pa.Array:
        values = [file.get(field.name) for file in decoded_files]
        if not pa.types.is_list(field.type):
            return pa.array(values, field.type)
        empty_array = pa.array([], field.type.value_type)
        arrays = [empty_array if value is None else value for value in values]
        offsets = list(accumulate(map(len, arrays), initial=0))
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(arrays), field.type)

    return pa.record_batch([build_column(field) for field in schema], schema=schema)


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each file to a row of quote column arrays, or ``problem`` and ``content`` on error."""
    schema = arrow_schema(_DECODED_SCHEMA)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded_files, input_bytes = [], 0
        for file in iter_rows(batches):
            decoded_files.append(_decode(file))
            input_bytes += len(file["content"])
            if input_bytes >= _BATCH_BYTES:
                yield _to_record_batch(decoded_files, schema)
                decoded_files, input_bytes = [], 0
        if decoded_files:
            yield _to_record_batch(decoded_files, schema)

    return ensure_parallelism(files.select(*_FILE_TYPES, "content")).mapInArrow(
        decode_batches, _DECODED_SCHEMA
    )


def skipped_files(decoded_files: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the error and their original content."""
    return decoded_files.filter("problem IS NOT NULL").select(
        "bucket", "object_key", "problem", "content"
    )


def file_quotes(decoded_files: DataFrame) -> DataFrame:
    """Explode successfully decoded files into normalized quote rows.

    Each row includes its ``row_index`` in the file and the file's latest date as ``last_day``.
    """
    zipped_columns = F.arrays_zip(*_VALUE_TYPES)
    rows = (
        decoded_files.withColumn(
            "trade_date", F.transform("trade_date", parse_loose_day)
        )
        .withColumn("last_day", F.array_max("trade_date"))
        .select(
            *_FILE_TYPES, "last_day", F.posexplode(zipped_columns).alias("at", "row")
        )
    )
    typed_rows = rows.select(
        *_FILE_TYPES,
        "last_day",
        F.expr("bigint(at) AS row_index"),
        "row.trade_date",
        "row.dt",
        "row.ticker",
        *(
            F.coalesce(f"row.{name}", parse_decimal(f"row.{name}_text")).alias(name)
            for name in REFINED_MEASURES
        ),
    )
    return normalize_quotes(typed_rows)


def _describe_columns(file: dict) -> Iterator[dict]:
    try:
        schema = read_file(file["content"]).schema
    except READ_ERRORS:
        return
    colliding_names = duplicate_names([snake_case(name) for name in schema.names])
    for name, family in dict.fromkeys(
        (field.name, type_family(field.type)) for field in schema
    ):
        snake_name = snake_case(name)
        column_info = {"column_name": name, "kind": family, "snake_name": snake_name}
        yield {**file, **column_info, "collides": snake_name in colliding_names}


def schema_drift(files: DataFrame) -> DataFrame:
    """Summarize occurrences and collisions by column name and type family across readable files."""
    columns = map_files(
        ensure_parallelism(files.select("bucket", "key_dt", "content")),
        _describe_columns,
        "bucket string, key_dt string, column_name string, kind string, snake_name string,"
        " collides boolean",
    )
    return columns.groupBy("column_name", "kind", "snake_name").agg(
        F.count("*").alias("files"),
        F.count_distinct("bucket").alias("buckets"),
        F.count_if("collides").alias("colliding_files"),
        F.min("key_dt").alias("first_dt"),
        F.max("key_dt").alias("last_dt"),
    )
