"""Helpers for building test input rows. All tickers, prices and notifications are synthetic."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotelake.runtime.tasks import arrow_schema
from quotelake.schemas import TABLE_SCHEMAS


def march_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a datetime in March 2026. March 2 is a Monday."""
    return datetime(2026, 3, day, hour, minute)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(rows, arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def raw_quotes(
    spark: SparkSession, closes: dict[str | None, dict[int, float | None]]
) -> DataFrame:
    """Build raw quotes from ``{ticker: {day_of_march: close}}``, each with a volume of 100."""
    rows = [
        {"ticker": ticker, "date": march_datetime(day), "close": close, "volume": 100}
        for ticker, series in closes.items()
        for day, close in series.items()
    ]
    return table(
        spark, "raw_quotes", [{**row, "quote_id": i} for i, row in enumerate(rows)]
    )


def ticker_lists(spark: SparkSession, *lists: list[str | None]) -> DataFrame:
    rows = [
        {"list_id": i, "ticker": ticker}
        for i, tickers in enumerate(lists)
        for ticker in tickers
    ]
    return table(
        spark, "ticker_lists", [{**row, "pos": i} for i, row in enumerate(rows)]
    )


def wide_frame_row(
    timestamp: datetime | None, closes: dict[str, float], **columns
) -> dict:
    """Build a wide-format row with only a closing price for each ticker."""
    cells = [(ticker, "Close", close) for ticker, close in closes.items()]
    return {"date": timestamp, "tickers": list(closes), "cells": cells, **columns}


def vendor_frames(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = [
        {"line_id": i, "batch_id": i, "fetched_at": march_datetime(13)}
        for i in range(len(rows))
    ]
    return table(
        spark,
        "vendor_frames",
        [{**default, **row} for default, row in zip(defaults, rows)],
    )


def record(key: object, bucket: object = "lake", source: object = "aws:s3") -> dict:
    return {
        "eventSource": source,
        "s3": {"bucket": {"name": bucket}, "object": {"key": key}},
    }


def notice_payload(*records: object) -> str:
    return json.dumps({"Records": records})


def raw_object_key(day: int) -> str:
    return f"raw/dt=2026-03-{day:02}/quotes.parquet"


def parquet_bytes(columns: dict | pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, compression="none")
    return sink.getvalue().to_pybytes()


def lake_objects(spark: SparkSession, **buckets: dict[str, bytes]) -> DataFrame:
    rows = [
        {
            "bucket": bucket,
            "object_key": key,
            "content": content,
            "modified_at": march_datetime(13),
        }
        for bucket, objects in buckets.items()
        for key, content in objects.items()
    ]
    return table(spark, "lake_objects", rows)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
