"""Standard reports, implemented as SQL queries on the catalog table.

Daily reports filter on both partition columns, so they scan a single partition.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.runtime.scratch import materialize
from quotelake.schemas import DAILY_AGG, QUOTES, REFINED_COLUMNS
from quotelake.sources.lake import Lake
from quotelake.sources.parquet import decode_partition_column, listing


def _run_query(
    spark: SparkSession, lake: Lake, statement: str, **values: object
) -> DataFrame:
    return spark.sql(statement, {"table": lake.table_name, **values})


def _run_query_eagerly(
    spark: SparkSession, lake: Lake, statement: str, **values: object
) -> DataFrame:
    """Run the query eagerly so that listing all table partitions uses one task per core."""
    with listing(spark):
        return materialize(
            decode_partition_column(_run_query(spark, lake, statement, **values)),
            "report",
        )


def preview(spark: SparkSession, lake: Lake, rows: int = 20) -> DataFrame:
    """Return a few arbitrary rows with all columns to verify that the table is readable."""
    statement = (
        f"SELECT {', '.join(REFINED_COLUMNS)} FROM IDENTIFIER(:table) LIMIT :rows"
    )
    return _run_query_eagerly(spark, lake, statement, rows=rows)


def quotes_for_day(spark: SparkSession, lake: Lake, day: date | str) -> DataFrame:
    """Return the quotes and indicators for ``day``, ordered by ticker."""
    statement = f"""
        SELECT trade_date, ticker, opening_price, high, low, closing_price, volume,
               prev_close, daily_return_pct, ma7_close
        FROM IDENTIFIER(:table)
        WHERE dt = :day AND dataset = '{QUOTES}'
        ORDER BY ticker, trade_date
    """
    return _run_query(spark, lake, statement, day=str(day))


def aggregates_for_day(spark: SparkSession, lake: Lake, day: date | str) -> DataFrame:
    """Return the aggregates for ``day``, ordered by ticker."""
    statement = f"""
        SELECT dt, ticker, avg_close, sum_volume, max_close, min_close, row_count
        FROM IDENTIFIER(:table)
        WHERE dt = :day AND dataset = '{DAILY_AGG}'
        ORDER BY ticker, year, month, day
    """
    return _run_query(spark, lake, statement, day=str(day))


def top_movers(
    spark: SparkSession, lake: Lake, day: date | str, count: int = 10
) -> DataFrame:
    """Return the day's highest signed returns, breaking ties by ascending ticker, then close."""
    statement = f"""
        SELECT dt, ticker, closing_price, prev_close, daily_return_pct
        FROM IDENTIFIER(:table)
        WHERE dt = :day AND dataset = '{QUOTES}' AND daily_return_pct IS NOT NULL
        ORDER BY daily_return_pct DESC, ticker, closing_price
        LIMIT :count
    """
    return _run_query(spark, lake, statement, day=str(day), count=count)


def day_summaries(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each day's row count and top gainer, if any, breaking ties by ascending ticker."""
    statement = """
        SELECT dt, count(*) AS refined_rows, max(daily_return_pct) AS top_return_pct,
               min_by(ticker, struct(-daily_return_pct, ticker))
                   FILTER (WHERE daily_return_pct IS NOT NULL) AS top_ticker
        FROM IDENTIFIER(:table)
        GROUP BY dt
    """
    return _run_query_eagerly(spark, lake, statement)


def table_contents(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count the rows and distinct tickers visible to SQL for each day and dataset."""
    statement = """
        SELECT dt, dataset, count(*) AS row_count, count(DISTINCT ticker) AS tickers
        FROM IDENTIFIER(:table)
        GROUP BY dt, dataset
    """
    return _run_query_eagerly(spark, lake, statement)
