"""Streaming queries over bars. Each processes all available data and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.queries.common import (
    BARS,
    DELIVERIES,
    LISTS,
    MEASURE_NAMES,
    QUOTES,
    indicators_cte,
)
from quotelake.schemas import AGGREGATES, DATE_PARTS, INDICATORS, MEASURES
from quotelake.sources.indicator_table import IndicatorTable
from quotelake.sources.lake import scratch_lake
from quotelake.sources.raw_layer import RawLayer
from quotelake.sources.tables import read_table, stream_table
from quotelake.streaming import board, quotes


def stream_upsert_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert vendor bars into an empty raw layer, keeping the latest arrival of each bar."""
    lake = scratch_lake(spark)
    quotes.upsert_raw(
        stream_table(spark, tables_dir, "vendor_bars"), lake
    ).awaitTermination()
    raw_df = RawLayer(spark, lake.raw).read()
    return raw_df.select("ticker", "date", "arrival_id", *MEASURES, "dt")


STREAM_UPSERT_RAW_SQL = f"""
    WITH {DELIVERIES}
    SELECT ticker, date, arrival_id, {MEASURE_NAMES}, trade_date::VARCHAR AS dt FROM last_deliveries
"""


def stream_refine_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the previous close, return and moving average as raw quotes arrive."""
    lake = scratch_lake(spark)
    quotes.refine_quotes(
        stream_table(spark, tables_dir, "raw_quotes"), lake
    ).awaitTermination()
    indicators_df = IndicatorTable(spark, lake.indicators).read()
    return indicators_df.select("ticker", "trade_date", "closing_price", *INDICATORS)


STREAM_REFINE_QUOTES_SQL = (
    f"WITH {BARS}, {indicators_cte('last_quotes')} SELECT * FROM indicators"
)


def stream_daily_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update each ticker's daily aggregates as raw quotes arrive."""
    lake = scratch_lake(spark)
    quotes.aggregate_daily(
        stream_table(spark, tables_dir, "raw_quotes"), lake
    ).awaitTermination()
    aggregates_df = quotes.daily_aggregates_table(spark, lake).read()
    return aggregates_df.select("dt", *DATE_PARTS, "ticker", *AGGREGATES, "row_count")


STREAM_DAILY_AGGREGATE_SQL = f"""
    WITH {QUOTES}
    SELECT dt, year(trade_date)::INT AS year, month(trade_date)::INT AS month,
           day(trade_date)::INT AS day, ticker, avg(close) AS avg_close, sum(volume) AS sum_volume,
           max(close) AS max_close, min(close) AS min_close, count(*) AS row_count
    FROM quotes WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY dt, trade_date, ticker
"""


def stream_latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain a snapshot of each ticker's latest close, previous close and return."""
    lake = scratch_lake(spark)
    board.keep_board(
        stream_table(spark, tables_dir, "vendor_bars"), lake
    ).awaitTermination()
    return board.read_board(spark, lake)


STREAM_LATEST_QUOTES_SQL = f"""
    WITH {DELIVERIES},
    closes AS (
        SELECT * FROM deliveries
        QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY arrival_id DESC) = 1
    ),
    {indicators_cte("closes")}
    SELECT * EXCLUDE (ma7_close) FROM indicators
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
"""


def stream_list_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit one alert per list when one of its tickers closes at least 5% from its open."""
    lake = scratch_lake(spark)
    ticker_lists_df = read_table(spark, tables_dir, "ticker_lists")
    bars_stream = stream_table(spark, tables_dir, "vendor_bars")
    quotes.alert_lists(bars_stream, ticker_lists_df, lake).awaitTermination()
    return quotes.alerts_table(spark, lake).read().drop("dt")


STREAM_LIST_ALERTS_SQL = f"""
    WITH {LISTS}, {DELIVERIES}
    SELECT DISTINCT list_id, ticker, trade_date, if(close > open, 'up', 'down') AS direction
    FROM members JOIN deliveries USING (ticker)
    WHERE open > 0 AND close > 0 AND (close / open >= 1.05 OR close / open <= 0.95)
"""
