"""Column names and types for the input tables and the lake's raw and refined layers."""

from collections.abc import Mapping

MEASURES = ("open", "high", "low", "close", "adj_close", "volume")
DATE_PARTS = ("year", "month", "day")

# Mapping from vendor column labels to measure names.
VENDOR_FIELDS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

# Known raw layer columns, in schema order.
RAW_TYPES = {
    "date": "timestamp_ntz",
    "ticker": "string",
    **dict.fromkeys(MEASURES, "double"),
    "dt": "string",
    **dict.fromkeys(DATE_PARTS, "int"),
}
RAW_COLUMNS = tuple(RAW_TYPES)
RAW_ID_TYPES = {"quote_id": "bigint", "arrival_id": "bigint"}

# Fallback partition value for raw rows missing both dt and date.
UNDATED = "NaT"

# Default catalog database and name for the refined table; a lake can override them.
DEFAULT_DATABASE = "default"
DEFAULT_TABLE = "b3_refined"

# Values of the refined table's dataset column.
QUOTES = "quotes"
DAILY_AGG = "daily_agg"

# Raw measures that are renamed in the refined table.
PRICE_NAMES = {"open": "opening_price", "close": "closing_price"}

REFINED_MEASURES = ("opening_price", "high", "low", "closing_price", "volume")
INDICATORS = ("prev_close", "daily_return_pct", "ma7_close")
AGGREGATES = ("avg_close", "sum_volume", "max_close", "min_close")

# Refined table columns, in schema order.
REFINED_TYPES = {
    "dataset": "string",
    "trade_date": "date",
    "dt": "string",
    **dict.fromkeys(DATE_PARTS, "int"),
    "ticker": "string",
    **dict.fromkeys(REFINED_MEASURES + INDICATORS + AGGREGATES, "double"),
    "row_count": "bigint",
}
REFINED_COLUMNS = tuple(REFINED_TYPES)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


TABLE_SCHEMAS = {
    "ticker_lists": "pos bigint, list_id bigint, ticker string",
    "vendor_frames": (
        "line_id bigint, batch_id bigint, fetched_at timestamp_ntz, target_date date, "
        "tickers array<string>, date timestamp_ntz, "
        "cells array<struct<level0: string, level1: string, amount: double>>"
    ),
    "vendor_bars": (
        "arrival_id bigint, run_id bigint, fetched_at timestamp_ntz, date timestamp_ntz, "
        f"ticker string, {to_ddl(dict.fromkeys(MEASURES, 'double'))}"
    ),
    "raw_quotes": f"quote_id bigint, {to_ddl(RAW_TYPES)}",
    "lake_objects": "bucket string, object_key string, modified_at timestamp_ntz, content binary",
    "arrival_notices": "notice_id bigint, received_at timestamp_ntz, payload string",
    "backfill_requests": (
        "request_id bigint, list_id bigint, requested_at timestamp_ntz, "
        "start_date string, end_date string"
    ),
}
