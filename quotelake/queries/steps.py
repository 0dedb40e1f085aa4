"""Individual steps of the load, refine and repair jobs, run on the full input for inspection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import (
    backfills,
    dedup,
    indicators,
    normalize,
    refine,
    tickers,
    union,
)
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS
from quotelake.operators.inventory import FILE_KEY
from quotelake.plans import repair
from quotelake.plans.refine import refined_quotes
from quotelake.queries.common import (
    DAILY_RETURN,
    DELIVERIES,
    FINITE_MEASURES,
    LISTS,
    MEASURE_NAMES,
    PARTITION_COLUMNS,
    QUOTES,
    REPORT_DAY,
    lake_with_raw_layer,
)
from quotelake.queries.files import TRIAL_REPAIR
from quotelake.queries.ingest import REQUEST_DAYS
from quotelake.queries.refine import REFINE_RANGE_SQL, REFINED_TABLE
from quotelake.queries.streams import STREAM_DAILY_AGGREGATE_SQL
from quotelake.schemas import DATE_PARTS, MEASURES, RAW_COLUMNS
from quotelake.sources import refined_table
from quotelake.sources.lake import scratch_lake
from quotelake.sources.raw_layer import RAW_ORDER, RawLayer
from quotelake.sources.tables import read_table

_RAW_ROWS = f"quote_id, date, ticker, {FINITE_MEASURES}, dt, year, month, day"

_ROW_INDICATORS = f"""
    WITH {QUOTES},
    recent AS (
        SELECT *, list({{'day': trade_date, 'close': close}}) OVER (
                   PARTITION BY ticker ORDER BY trade_date, quote_id ROWS 6 PRECEDING
               ) AS seven
        FROM quotes WHERE ticker IS NOT NULL AND date IS NOT NULL
    ),
    framed AS (
        SELECT *, close AS closing_price,
               [bar.close FOR bar IN seven IF trade_date - bar.day <= 7] AS frame
        FROM recent
    ),
    indicators AS (
        SELECT *, frame[-2] AS prev_close, {DAILY_RETURN}, list_avg(frame) AS ma7_close FROM framed
    )
    SELECT quote_id, ticker, trade_date, closing_price
"""

_LISTED_FILES = r"""
    SELECT bucket, object_key, try_cast(object_key[-25:-16] AS DATE) AS dt FROM lake_objects
    WHERE regexp_full_match(object_key, 'raw/(.*/)?dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/quotes\.parquet')
"""


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.cast_measures(read_table(spark, tables_dir, "raw_quotes"))


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.cast_measures(read_table(spark, tables_dir, "vendor_bars"))


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_quotes(read_table(spark, tables_dir, "raw_quotes"))


def _indicator(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    keyed_df = _quotes(spark, tables_dir).filter(dedup.HAS_KEY)
    indicators_df = indicators.daily_indicators(keyed_df, order=["quote_id"])
    return indicators_df.select(
        "quote_id", "ticker", "trade_date", "closing_price", name
    )


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union raw quotes (``source`` 0) and vendor bars (``source`` 1) by column name."""
    return union.union_batches(
        [_raw(spark, tables_dir), _deliveries(spark, tables_dir)], "source"
    )


UNION_BATCHES_SQL = f"""
    SELECT {_RAW_ROWS}, 0 AS source FROM raw_quotes
    UNION ALL BY NAME SELECT * REPLACE ({FINITE_MEASURES}), 1 AS source FROM vendor_bars
"""


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate vendor bars, keeping the latest record by ``arrival_id``."""
    latest_df = dedup.deduplicate_bars(_deliveries(spark, tables_dir), "arrival_id")
    return latest_df.select("ticker", "date", "arrival_id", *MEASURES)


DEDUP_KEEP_LAST_SQL = f"""
    WITH {DELIVERIES} SELECT ticker, date, arrival_id, {MEASURE_NAMES} FROM last_deliveries
"""


def add_partition_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the ``dt`` partition value and date parts for each vendor bar."""
    bars_df = normalize.add_partition_columns(_deliveries(spark, tables_dir))
    return bars_df.select("arrival_id", "ticker", "date", "dt", *DATE_PARTS)


ADD_PARTITION_COLUMNS_SQL = (
    f"SELECT arrival_id, ticker, date, {PARTITION_COLUMNS} FROM vendor_bars"
)


def order_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return vendor bars with the raw layer's columns first, followed by any extra columns."""
    return normalize.order_columns(_deliveries(spark, tables_dir))


ORDER_COLUMNS_SQL = f"""
    SELECT date, ticker, {FINITE_MEASURES}, arrival_id, run_id, fetched_at FROM vendor_bars
"""


def sort_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort raw quotes in the raw layer's storage order."""
    return _raw(spark, tables_dir).orderBy("dt", *RAW_ORDER)


SORT_RAW_ROWS_SQL = f"""
    SELECT {_RAW_ROWS} FROM raw_quotes
    ORDER BY dt NULLS FIRST, ticker NULLS FIRST, date NULLS FIRST, quote_id
"""


def calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand each accepted backfill request into one row per calendar day."""
    return backfills.calendar_days(read_table(spark, tables_dir, "backfill_requests"))


CALENDAR_DAYS_SQL = f"WITH {REQUEST_DAYS} SELECT * FROM request_days"


def scan_daily_input(
    spark: SparkSession, tables_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Read one daily partition of the raw layer using the refine job's input reader."""
    lake = lake_with_raw_layer(spark, tables_dir)
    return (
        RawLayer(spark, lake.raw)
        .read_input(f"{lake.raw}/dt={day}")
        .select(*RAW_COLUMNS)
    )


SCAN_DAILY_INPUT_SQL = f"""
    WITH {QUOTES} SELECT {", ".join(RAW_COLUMNS)} FROM quotes WHERE dt = '{REPORT_DAY}'
"""


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast raw quote measures to double, replacing non-finite values with null."""
    return _raw(spark, tables_dir)


CAST_MEASURES_SQL = f"SELECT {_RAW_ROWS} FROM raw_quotes"


def rename_price_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename the raw ``open`` and ``close`` columns to match the refined schema."""
    return normalize.rename_price_columns(_raw(spark, tables_dir))


RENAME_PRICE_COLUMNS_SQL = f"""
    SELECT * RENAME (open AS opening_price, close AS closing_price) FROM ({CAST_MEASURES_SQL})
"""


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each raw quote's trade date, fill in a missing ``dt`` and recompute the date parts."""
    normalized_df = normalize.normalize_dates(_raw(spark, tables_dir))
    return normalized_df.select("quote_id", "trade_date", "dt", *DATE_PARTS)


NORMALIZE_DATES_SQL = f"""
    WITH {QUOTES}
    SELECT quote_id, trade_date, dt, year(date)::INT AS year, month(date)::INT AS month,
           day(date)::INT AS day
    FROM quotes
"""


def processing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the processing date that a refine run would infer from the full raw table."""
    return refine.processing_day(_quotes(spark, tables_dir))


PROCESSING_DAY_SQL = f"""
    WITH {QUOTES}
    SELECT max(trade_date) AS trade_date, max(dt) AS dt FROM quotes WHERE date IS NOT NULL
"""


def distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct non-null tickers in the raw layer."""
    return tickers.distinct_tickers(_raw(spark, tables_dir))


DISTINCT_TICKERS_SQL = "SELECT DISTINCT ticker FROM raw_quotes WHERE ticker IS NOT NULL"


def restrict_to_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter raw quotes to tickers that appear in at least one ticker list."""
    universe_df = tickers.universe(read_table(spark, tables_dir, "ticker_lists"))
    filtered_df = tickers.restrict_to_tickers(
        _raw(spark, tables_dir), universe_df, "quote_id"
    )
    return filtered_df.select("quote_id", *RAW_COLUMNS)


RESTRICT_TO_TICKERS_SQL = (
    f"WITH {LISTS} {CAST_MEASURES_SQL} SEMI JOIN universe USING (ticker)"
)


def filter_lookback(
    spark: SparkSession, tables_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the quotes in the lookback window used to refine ``day``."""
    history_df = refine.filter_lookback(
        _quotes(spark, tables_dir), [day], DEFAULT_LOOKBACK_DAYS
    )
    return history_df.select("quote_id", "dt", "ticker", "trade_date", "closing_price")


FILTER_LOOKBACK_SQL = f"""
    WITH {QUOTES} SELECT quote_id, dt, ticker, trade_date, close AS closing_price FROM quotes
    WHERE DATE '{REPORT_DAY}' - trade_date BETWEEN 0 AND 7
"""


def filter_day(
    spark: SparkSession, tables_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the quotes in one ``dt`` partition, regardless of trade date."""
    partition_df = refine.filter_day(_quotes(spark, tables_dir), day)
    return partition_df.select(
        "quote_id", "dt", "ticker", "trade_date", "closing_price"
    )


FILTER_DAY_SQL = f"""
    WITH {QUOTES} SELECT quote_id, dt, ticker, trade_date, close AS closing_price FROM quotes
    WHERE dt = '{REPORT_DAY}'
"""


def prev_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each raw quote's previous close within a seven-day lookback."""
    return _indicator(spark, tables_dir, "prev_close")


PREV_CLOSE_SQL = f"{_ROW_INDICATORS}, prev_close FROM indicators"


def daily_return_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each raw quote's percentage return relative to ``prev_close``."""
    return _indicator(spark, tables_dir, "daily_return_pct")


DAILY_RETURN_PCT_SQL = f"{_ROW_INDICATORS}, daily_return_pct FROM indicators"


def ma7_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each raw quote's seven-row moving average within a seven-day lookback."""
    return _indicator(spark, tables_dir, "ma7_close")


MA7_CLOSE_SQL = f"{_ROW_INDICATORS}, ma7_close FROM indicators"


def daily_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate closing prices and volumes by ``dt`` partition, trade date and ticker."""
    return refine.daily_aggregate(_quotes(spark, tables_dir).filter(dedup.HAS_KEY))


DAILY_AGGREGATE_SQL = STREAM_DAILY_AGGREGATE_SQL


def conform_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the refined quotes for all days to the refined table's 20-column schema."""
    quotes_df = refined_quotes(read_table(spark, tables_dir, "raw_quotes"))
    return refine.conform_refined(quotes_df, "quotes")


CONFORM_REFINED_SQL = (
    f"WITH {REFINED_TABLE} SELECT * FROM refined_table WHERE dataset = 'quotes'"
)


def union_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the refined quotes and daily aggregates for all days without writing them."""
    quotes_df = refined_quotes(read_table(spark, tables_dir, "raw_quotes"))
    return refine.union_refined(quotes_df)


def write_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both datasets as partitioned files, bypassing the catalog, and read them back."""
    lake = scratch_lake(spark)
    refined_table.write_refined(union_refined(spark, tables_dir), lake)
    return refined_table.read_refined_files(spark, lake)


UNION_REFINED_SQL = WRITE_REFINED_SQL = REFINE_RANGE_SQL


def list_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the raw files that a repair scans, with the partition date from each object key."""
    files_df = repair.ALL_FILES.scanned(read_table(spark, tables_dir, "lake_objects"))
    return files_df.selectExpr(*FILE_KEY, "key_day AS dt")


LIST_RAW_FILES_SQL = _LISTED_FILES


def select_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the raw files selected by a repair with a date range and a file limit."""
    files_df = TRIAL_REPAIR.matched(read_table(spark, tables_dir, "lake_objects"))
    return files_df.selectExpr(*FILE_KEY, "key_day AS dt")


SELECT_RAW_FILES_SQL = f"""
    {_LISTED_FILES}
    AND coalesce(dt BETWEEN '{TRIAL_REPAIR.first_day}' AND '{TRIAL_REPAIR.last_day}', true)
    QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY object_key) <= {TRIAL_REPAIR.max_files}
"""


def nanos_to_micros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every nanosecond timestamp in the stored raw files, truncated to microseconds."""
    return repair.converted_values(read_table(spark, tables_dir, "lake_objects"))
