"""Queries that build the refined table and report on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import indicators
from quotelake.operators.normalize import normalize_quotes
from quotelake.plans import refine, reports
from quotelake.queries.common import (
    QUOTES,
    REPORT_DAY,
    lake_with_raw_layer,
    refined_cte,
)
from quotelake.sources import refined_table
from quotelake.sources.lake import Lake, scratch_lake
from quotelake.sources.tables import read_table


def _refined_lake(
    spark: SparkSession, tables_dir: str, day: date | None = None
) -> Lake:
    """Refine ``raw_quotes`` into a scratch lake, for ``day`` only or for all days if None."""
    lake = scratch_lake(spark)
    refine.refine_range(
        spark, lake, day, day, raw=read_table(spark, tables_dir, "raw_quotes")
    )
    return lake


REFINED_TABLE = f"""
    {QUOTES}, {refined_cte("quotes")},
    quote_rows AS (
        SELECT 'quotes' AS dataset, trade_date, dt, year(trade_date)::INT AS year,
               month(trade_date)::INT AS month, day(trade_date)::INT AS day, ticker,
               opening_price, high, low, closing_price, volume,
               prev_close, daily_return_pct, ma7_close
        FROM refined
    ),
    aggregate_rows AS (
        SELECT 'daily_agg' AS dataset, try_cast(dt AS DATE) AS trade_date, dt, year, month, day,
               ticker, avg(closing_price) AS avg_close, sum(volume) AS sum_volume,
               max(closing_price) AS max_close, min(closing_price) AS min_close,
               count(*) AS row_count
        FROM quote_rows GROUP BY dt, year, month, day, ticker
    ),
    refined_table AS (SELECT * FROM quote_rows UNION ALL BY NAME SELECT * FROM aggregate_rows)
"""


def refine_day(
    spark: SparkSession, tables_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Refine one daily partition of the raw layer and return the catalog table."""
    lake = lake_with_raw_layer(spark, tables_dir)
    refine.refine_day(spark, lake, f"{lake.raw}/dt={day}")
    return refined_table.read_refined(spark, lake)


REFINE_DAY_SQL = (
    f"WITH {REFINED_TABLE} SELECT * FROM refined_table WHERE dt = '{REPORT_DAY}'"
)


def refine_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the full raw history in one job and read back the output files."""
    return refined_table.read_refined_files(spark, _refined_lake(spark, tables_dir))


REFINE_RANGE_SQL = f"WITH {REFINED_TABLE} SELECT * FROM refined_table"


def register_refined_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the table, refine all days into it, and query its counts per day and dataset."""
    lake = scratch_lake(spark)
    refined_table.register_refined_table(spark, lake)
    refine.refine_range(spark, lake, raw=read_table(spark, tables_dir, "raw_quotes"))
    return reports.table_contents(spark, lake)


REGISTER_REFINED_TABLE_SQL = f"""
    WITH {REFINED_TABLE}
    SELECT dt, dataset, count(*) AS row_count, count(DISTINCT ticker) AS tickers
    FROM refined_table GROUP BY dt, dataset
"""


def preview_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the full refined history and return 20 arbitrary rows of the table."""
    return reports.preview(spark, _refined_lake(spark, tables_dir))


def quotes_for_day(
    spark: SparkSession, tables_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return one day's refined quotes and indicators, ordered by ticker."""
    return reports.quotes_for_day(spark, _refined_lake(spark, tables_dir, day), day)


QUOTES_FOR_DAY_SQL = f"""
    WITH {REFINED_TABLE}
    SELECT * EXCLUDE (dataset, dt, year, month, day) FROM quote_rows
    WHERE dt = '{REPORT_DAY}' ORDER BY ticker
"""


def aggregates_for_day(
    spark: SparkSession, tables_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return one day's aggregates, ordered by ticker."""
    return reports.aggregates_for_day(spark, _refined_lake(spark, tables_dir, day), day)


AGGREGATES_FOR_DAY_SQL = f"""
    WITH {REFINED_TABLE}
    SELECT * EXCLUDE (dataset, trade_date, year, month, day) FROM aggregate_rows
    WHERE dt = '{REPORT_DAY}' ORDER BY ticker
"""


def top_movers(
    spark: SparkSession, tables_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return one day's top ten quotes by daily return."""
    return reports.top_movers(spark, _refined_lake(spark, tables_dir, day), day)


TOP_MOVERS_SQL = f"""
    WITH {REFINED_TABLE}
    SELECT dt, ticker, closing_price, prev_close, daily_return_pct FROM quote_rows
    WHERE dt = '{REPORT_DAY}' AND daily_return_pct IS NOT NULL
    ORDER BY daily_return_pct DESC, ticker, closing_price LIMIT 10
"""


def lookback_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each day's indicators across lookback windows of 7, 10 and 14 days."""
    quotes_df = normalize_quotes(read_table(spark, tables_dir, "raw_quotes"))
    return indicators.lookback_sensitivity(quotes_df)


LOOKBACK_SENSITIVITY_SQL = f"""
    WITH {QUOTES},
    recent AS (
        SELECT trade_date, list({{'day': trade_date, 'close': close}}) OVER (
                   PARTITION BY ticker ORDER BY trade_date, quote_id ROWS 6 PRECEDING
               ) AS seven
        FROM quotes WHERE ticker IS NOT NULL AND date IS NOT NULL
    ),
    settings AS (SELECT *, unnest([7, 10, 14]) AS lookback_days FROM recent),
    frames AS (
        SELECT *, [bar.close FOR bar IN seven IF trade_date - bar.day <= lookback_days] AS frame
        FROM settings
    )
    SELECT trade_date, lookback_days, count(*) AS row_count,
           count(*) FILTER (len(frame) = 1) AS no_previous,
           count(*) FILTER (len(frame) = 7) AS full_frames, avg(list_avg(frame)) AS mean_ma7
    FROM frames GROUP BY ALL
"""
