"""Normalize quotes with varying column names and types to a layer's schema."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from quotelake.errors import SchemaError
from quotelake.functions import quoted
from quotelake.functions.dates import EPOCH, date_parts, day_label
from quotelake.functions.numbers import finite_or_null, parse_decimal
from quotelake.functions.text import snake_case
from quotelake.schemas import (
    MEASURES,
    PRICE_NAMES,
    RAW_COLUMNS,
    REFINED_MEASURES,
    UNDATED,
)

# Columns required in every quote source. Each tuple lists the accepted normalized names.
_REQUIRED_COLUMNS = (("ticker",), ("trade_date", "date"), ("closing_price",))


def duplicate_names(names: Sequence[str]) -> list[str]:
    """Return the names that occur more than once, sorted."""
    return sorted(name for name, count in Counter(names).items() if count > 1)


def _require_unique_names(names: list[str]) -> list[str]:
    if duplicates := duplicate_names(names):
        raise SchemaError(f"colliding column names: {', '.join(duplicates)}")
    return names


def refined_names(columns: Sequence[str]) -> list[str]:
    """Return normalized column names. Raises if names collide or a required column is missing."""
    names = _require_unique_names(
        [PRICE_NAMES.get(name, name) for name in map(snake_case, columns)]
    )
    missing = [
        " or ".join(aliases)
        for aliases in _REQUIRED_COLUMNS
        if not set(aliases) & set(names)
    ]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return names


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Convert all column names to snake_case. Raises ``SchemaError`` on a name collision."""
    return rows.toDF(
        *_require_unique_names([snake_case(name) for name in rows.columns])
    )


def rename_price_columns(
    rows: DataFrame, names: Mapping[str, str] = PRICE_NAMES
) -> DataFrame:
    """Rename ``open`` and ``close`` to their refined names. Raises on a name collision."""
    return rows.toDF(
        *_require_unique_names([names.get(name, name) for name in rows.columns])
    )


def cast_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Missing columns and values that fail to cast become null."""
    current_types = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: F.expr(
                f"try_cast({quoted(name) if name in current_types else 'NULL'} AS {dtype})"
            )
            for name, dtype in column_types.items()
            if current_types.get(name) != dtype
        }
    )


def cast_measures(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Cast measure columns to double. Missing, unparsable and non-finite values become null."""
    string_cols = [
        name for name, dtype in rows.dtypes if dtype == "string" and name in measures
    ]
    if string_cols:
        rows = rows.withColumns({name: parse_decimal(name) for name in string_cols})
    typed_df = cast_columns(rows, dict.fromkeys(measures, "double"))
    return typed_df.withColumns({name: finite_or_null(name) for name in measures})


def to_local_timestamp(
    rows: DataFrame, col_name: str, timezone: str | None = None
) -> Column:
    """Convert a date, timestamp or string column to ``timestamp_ntz``, or null if unparsable.

    Time-zone-aware timestamps are converted to ``timezone`` (default: the session time zone).
    """
    dtype = rows.schema[col_name].dataType
    if isinstance(dtype, TimestampType) and timezone:
        utc_timestamp = F.timestamp_add(
            "MICROSECOND", F.unix_micros(col_name), F.expr(EPOCH)
        )
        return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_timestamp)
    if isinstance(dtype, DateType | TimestampType | TimestampNTZType):
        return F.col(col_name).cast("timestamp_ntz")
    return F.col(col_name).cast("string").try_cast("timestamp_ntz")


def add_partition_columns(bars: DataFrame, timezone: str | None = None) -> DataFrame:
    """Derive ``dt``, ``year``, ``month`` and ``day`` from ``date``."""
    local_timestamp = to_local_timestamp(bars, "date", timezone)
    return bars.withColumns(
        {"dt": day_label(local_timestamp), **date_parts(local_timestamp)}
    )


def fill_missing_dt(raw_df: DataFrame) -> DataFrame:
    """Fill null ``dt`` values from ``date``, falling back to the ``UNDATED`` partition."""
    return raw_df.withColumn(
        "dt", F.coalesce(F.expr("string(dt)"), day_label("date"), F.lit(UNDATED))
    )


def order_columns(
    rows: DataFrame, leading_cols: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Move any ``leading_cols`` that exist to the front, preserving the order of the rest."""
    columns = rows.columns
    names = dict.fromkeys(
        [*(name for name in leading_cols if name in columns), *columns]
    )
    return rows.select(*map(quoted, names))


def normalize_dates(rows: DataFrame, timezone: str | None = None) -> DataFrame:
    """Add ``trade_date``, its date parts and ``dt``. Existing ``dt`` values are kept as strings."""
    columns = rows.columns
    source_col = next(
        (name for name in ("trade_date", "date") if name in columns), None
    )
    if source_col is None:
        raise SchemaError("missing columns: trade_date or date")
    dated_df = rows.withColumn(
        "trade_date", F.to_date(to_local_timestamp(rows, source_col, timezone))
    )
    dt = day_label("trade_date")
    if "dt" in columns:
        dt = F.coalesce(F.col("dt").cast("string"), dt)
    return dated_df.withColumns({"dt": dt, **date_parts("trade_date")})


def normalize_quotes(rows: DataFrame, timezone: str | None = None) -> DataFrame:
    """Normalize the column names, dates and measure types of raw quotes to the refined schema.

    Raises ``SchemaError`` if column names collide or the ticker, date or close column is missing.
    """
    renamed_df = rows.toDF(*refined_names(rows.columns))
    return cast_measures(normalize_dates(renamed_df, timezone), REFINED_MEASURES)
