"""Ingestion queries for ticker lists, vendor downloads and backfills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import backfills, deliveries, frames, tickers
from quotelake.plans import bootstrap, chains, ingest
from quotelake.queries.common import (
    DELIVERIES,
    FINITE_MEASURES,
    LISTS,
    MEASURE_NAMES,
    PARTITION_COLUMNS,
    QUOTES,
    lake_with_raw_layer,
    refined_cte,
)
from quotelake.runtime.tasks import ensure_parallelism
from quotelake.schemas import INDICATORS, MEASURES, RAW_COLUMNS, VENDOR_FIELDS
from quotelake.sources.lake import scratch_lake
from quotelake.sources.raw_layer import RawLayer
from quotelake.sources.refined_table import read_refined
from quotelake.sources.tables import read_table

BACKFILL_START = date(2026, 3, 2)
BACKFILL_END = date(2026, 3, 12)


def _downloads(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, tables_dir, name)
        for name in ("ticker_lists", "vendor_frames")
    ]


def _checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "backfill_requests")
    ingest.report_rejected_requests(requests, scratch_lake(spark))
    return requests


_LAST_AMOUNTS = ", ".join(
    f"last(amount ORDER BY place) FILTER (field = '{label}') AS {measure}"
    for label, measure in VENDOR_FIELDS.items()
)

_LONG_BARS = f"""
    cells AS (
        SELECT * EXCLUDE (cells), unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
        FROM vendor_frames
    ),
    owned AS (
        SELECT *, cell.amount AS amount,
               CASE WHEN cell.level1 IS NULL THEN tickers[1]
                    WHEN list_contains(tickers, cell.level1) THEN cell.level1
                    WHEN list_contains(tickers, cell.level0) THEN cell.level0 END AS ticker,
               if(cell.level1 IS NULL OR list_contains(tickers, cell.level1),
                  cell.level0, cell.level1) AS field
        FROM cells WHERE cell IS NOT NULL
    ),
    pivoted AS (
        SELECT line_id, batch_id, target_date, date, ticker, {_LAST_AMOUNTS}
        FROM owned WHERE ticker IS NOT NULL GROUP BY ALL
    ),
    long_bars AS (
        SELECT line_id, batch_id, target_date, date, ticker, {FINITE_MEASURES} FROM pivoted
    )
"""

_LATEST_BARS = f"""
    {LISTS}, {QUOTES}, {_LONG_BARS},
    new_bars AS (
        SELECT date, ticker, {MEASURE_NAMES}, {PARTITION_COLUMNS}, date::DATE AS trade_date
        FROM long_bars SEMI JOIN universe USING (ticker)
        WHERE target_date IS NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, line_id DESC) = 1
    ),
    layer AS (
        SELECT * FROM quotes ANTI JOIN new_bars USING (dt, ticker, date)
        UNION ALL BY NAME SELECT * FROM new_bars
    )
"""

_BACKFILLED_BARS = f"""
    {LISTS}, {_LONG_BARS},
    new_bars AS (
        SELECT date, ticker, {MEASURE_NAMES}, {PARTITION_COLUMNS}
        FROM long_bars SEMI JOIN universe USING (ticker)
        WHERE date::DATE = target_date
          AND target_date BETWEEN '{BACKFILL_START}' AND '{BACKFILL_END}'
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY line_id DESC) = 1
    )
"""

REQUEST_DAYS = """
    bounds AS (
        SELECT request_id, list_id,
               CASE WHEN coalesce(start_date, '') = '' THEN date_trunc('week', requested_at)::DATE
                    WHEN try_cast(start_date AS DATE)::VARCHAR = start_date
                        THEN try_cast(start_date AS DATE) END AS first_day,
               CASE WHEN coalesce(end_date, '') = '' THEN requested_at::DATE
                    WHEN try_cast(end_date AS DATE)::VARCHAR = end_date
                        THEN try_cast(end_date AS DATE) END AS last_day
        FROM backfill_requests
    ),
    request_days AS (
        SELECT request_id, list_id,
               unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS calendar_day
        FROM bounds WHERE first_day <= last_day
    )
"""


def sanitize_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize user-entered ticker lists into an ordered universe of distinct valid symbols."""
    return ingest.clean_universe(read_table(spark, tables_dir, "ticker_lists"))


SANITIZE_TICKERS_SQL = f"""
    WITH {LISTS} SELECT *, row_number() OVER (ORDER BY first_pos) AS place FROM universe
"""


def download_batches(
    spark: SparkSession, tables_dir: str, batch_size: int = tickers.DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Split the universe into download batches of space-separated tickers."""
    universe = tickers.sanitize_tickers(read_table(spark, tables_dir, "ticker_lists"))
    batches = tickers.download_batches(universe, batch_size)
    return batches.selectExpr("batch_no", "array_join(tickers, ' ') AS tickers")


DOWNLOAD_BATCHES_SQL = f"""
    SELECT ceil(place / 6)::BIGINT AS batch_no, string_agg(ticker, ' ' ORDER BY place) AS tickers
    FROM ({SANITIZE_TICKERS_SQL}) GROUP BY batch_no
"""


def wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the wide vendor frames to one bar per line and ticker."""
    bars = frames.wide_to_long(
        ensure_parallelism(read_table(spark, tables_dir, "vendor_frames"))
    )
    return bars.select("line_id", "batch_id", "date", "ticker", *MEASURES)


WIDE_TO_LONG_SQL = f"WITH {_LONG_BARS} SELECT * EXCLUDE (target_date) FROM long_bars"


def download_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the requested tickers whose download returned no usable data and needs a retry."""
    return frames.download_gaps(read_table(spark, tables_dir, "vendor_frames"))


DOWNLOAD_GAPS_SQL = """
    WITH requested AS (SELECT DISTINCT batch_id, unnest(tickers) AS ticker FROM vendor_frames),
    cells AS (SELECT batch_id, tickers[1] AS head, unnest(cells) AS cell FROM vendor_frames),
    found AS (
        SELECT requested.batch_id, ticker, count(cell) AS cells,
               count(*) FILTER (isfinite(cell.amount)) AS amounts
        FROM requested LEFT JOIN cells ON cells.batch_id = requested.batch_id
         AND if(cell.level1 IS NULL, ticker = head, ticker IN (cell.level0, cell.level1))
        WHERE ticker IS NOT NULL GROUP BY ALL
    ),
    batches AS (
        SELECT batch_id, min(fetched_at) AS fetched_at, min(target_date) AS target_date,
               sum(len(cells)) AS all_cells
        FROM vendor_frames GROUP BY batch_id
    )
    SELECT batch_id, ticker,
           CASE WHEN all_cells = 0 THEN 'empty_batch' WHEN cells = 0 THEN 'missing_ticker'
                ELSE 'no_values' END AS problem,
           fetched_at, target_date
    FROM found JOIN batches USING (batch_id) WHERE amounts = 0
"""


def ingest_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily load on the raw layer, and return the partitions that received new bars."""
    lake = lake_with_raw_layer(spark, tables_dir)
    report = ingest.ingest_latest(*_downloads(spark, tables_dir), lake)
    return RawLayer(spark, lake.raw).read(report.days).select(*RAW_COLUMNS)


INGEST_LATEST_SQL = f"""
    WITH {_LATEST_BARS} SELECT {", ".join(RAW_COLUMNS)} FROM layer SEMI JOIN new_bars USING (dt)
"""


def daily_close_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the end-of-day pipeline (load, refine, report), and return the day's top gainers."""
    lake = lake_with_raw_layer(spark, tables_dir)
    return chains.daily_close(*_downloads(spark, tables_dir), lake)


DAILY_CLOSE_RUN_SQL = f"""
    WITH {_LATEST_BARS}, {refined_cte("layer", "quote_id NULLS LAST")}
    SELECT dt, ticker, closing_price, prev_close, daily_return_pct FROM refined
    WHERE dt = (SELECT max(dt) FROM new_bars) AND daily_return_pct IS NOT NULL
    ORDER BY daily_return_pct DESC, ticker, closing_price LIMIT 10
"""


def backfill_range(
    spark: SparkSession,
    tables_dir: str,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Backfill a range of raw partitions from single-day downloads, and read them back."""
    lake = scratch_lake(spark)
    report = ingest.backfill_range(*_downloads(spark, tables_dir), lake, start, end)
    return RawLayer(spark, lake.raw).read(report.days).select(*RAW_COLUMNS)


BACKFILL_RANGE_SQL = f"WITH {_BACKFILLED_BARS} SELECT * FROM new_bars"


def backfill_and_refine(
    spark: SparkSession,
    tables_dir: str,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Backfill and refine a range of raw partitions, and return the written indicators."""
    lake = lake_with_raw_layer(spark, tables_dir)
    chains.backfill_and_refine(*_downloads(spark, tables_dir), lake, start, end)
    quotes = read_refined(spark, lake).filter("dataset = 'quotes'")
    return quotes.select("ticker", "trade_date", "closing_price", *INDICATORS)


BACKFILL_AND_REFINE_SQL = f"""
    WITH {_BACKFILLED_BARS}, {QUOTES},
    layer AS (
        SELECT * FROM quotes ANTI JOIN new_bars USING (dt)
        UNION ALL BY NAME SELECT *, date::DATE AS trade_date FROM new_bars
    ),
    {refined_cte("layer", "quote_id NULLS LAST, date")}
    SELECT ticker, trade_date, closing_price, prev_close, daily_return_pct, ma7_close
    FROM refined WHERE quote_id IS NULL
"""


def bootstrap_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap a lake from the downloads and return each day's counts, statuses and top gainer."""
    return bootstrap.bootstrap_lake(*_downloads(spark, tables_dir), scratch_lake(spark))


BOOTSTRAP_LAKE_SQL = f"""
    WITH {LISTS}, {_LONG_BARS},
    listed AS (SELECT * FROM long_bars SEMI JOIN universe USING (ticker)),
    chosen AS (
        SELECT * FROM listed WHERE date::DATE = target_date
        UNION ALL SELECT * FROM listed WHERE target_date IS NULL
        QUALIFY date = max(date) OVER (PARTITION BY ticker)
    ),
    loaded AS (
        SELECT *, date::DATE AS day FROM chosen
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY line_id DESC) = 1
    ),
    moves AS (
        SELECT *, if(day - lag(day) OVER w <= 7,
                     (close / nullif(lag(close) OVER w, 0) - 1) * 100, NULL) AS pct
        FROM loaded WINDOW w AS (PARTITION BY ticker ORDER BY date)
    )
    SELECT day::VARCHAR AS dt, 'raw/dt=' || day || '/quotes.parquet' AS object_key,
           count(*) AS raw_rows, count(*) + count(DISTINCT ticker) AS refined_rows,
           'skipped_no_ns' AS audit_status, 'ok' AS arrival_status,
           first(ticker ORDER BY pct DESC, ticker) FILTER (pct IS NOT NULL) AS top_ticker,
           max(pct) AS top_return_pct
    FROM moves GROUP BY day
"""


def write_raw_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a raw layer from the latest version of each vendor bar, and read it back."""
    lake = scratch_lake(spark)
    ingest.write_raw_daily(read_table(spark, tables_dir, "vendor_bars"), lake)
    return RawLayer(spark, lake.raw).read().select(*RAW_COLUMNS)


WRITE_RAW_DAILY_SQL = f"""
    WITH {DELIVERIES} SELECT date, ticker, {MEASURE_NAMES}, {PARTITION_COLUMNS} FROM last_deliveries
"""


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each download run: rows, tickers, days, empty bars and new bars."""
    return deliveries.run_summaries(read_table(spark, tables_dir, "vendor_bars"))


INGEST_SUMMARY_SQL = f"""
    WITH once AS (
        SELECT DISTINCT arrival_id, run_id, fetched_at, ticker, date, {FINITE_MEASURES}
        FROM vendor_bars
    ),
    marked AS (
        SELECT *, arrival_id = min(arrival_id) OVER (PARTITION BY ticker, date) AS earliest
        FROM once
    )
    SELECT run_id, min(fetched_at) AS started_at, count(*) AS row_count,
           count(DISTINCT ticker) AS tickers,
           coalesce(string_agg(DISTINCT date::DATE::VARCHAR, ',' ORDER BY date::DATE::VARCHAR), '')
               AS days,
           count(*) FILTER (coalesce({MEASURE_NAMES}) IS NULL) AS empty_bars,
           count(*) FILTER (earliest AND ticker IS NOT NULL AND date IS NOT NULL) AS new_bars
    FROM marked GROUP BY run_id
"""


def latest_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each universe ticker's latest raw close and lag to detect stale or missing data."""
    return tickers.ticker_freshness(
        read_table(spark, tables_dir, "ticker_lists"),
        read_table(spark, tables_dir, "raw_quotes"),
    )


LATEST_PER_TICKER_SQL = f"""
    WITH {LISTS}, {QUOTES},
    latest AS (
        SELECT * FROM quotes WHERE date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, quote_id DESC) = 1
    )
    SELECT ticker, trade_date, close,
           ((SELECT max(trade_date) FROM quotes) - trade_date)::INT AS days_behind
    FROM universe LEFT JOIN latest USING (ticker)
"""


def backfill_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each requested backfill day as ``processed`` or ``no_data``."""
    return backfills.backfill_coverage(
        _checked_requests(spark, tables_dir),
        read_table(spark, tables_dir, "ticker_lists"),
        read_table(spark, tables_dir, "vendor_bars"),
    )


BACKFILL_COVERAGE_SQL = f"""
    WITH {LISTS}, {REQUEST_DAYS},
    offered AS (
        SELECT DISTINCT list_id, ticker, date::DATE AS calendar_day
        FROM members JOIN vendor_bars USING (ticker)
    )
    SELECT request_id, calendar_day, count(ticker) AS tickers,
           if(count(ticker) > 0, 'processed', 'no_data') AS status
    FROM request_days LEFT JOIN offered USING (list_id, calendar_day) GROUP BY ALL
"""


def merge_backfill_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each list's requested backfill ranges so that no day is loaded twice."""
    return backfills.merge_ranges(_checked_requests(spark, tables_dir))


MERGE_BACKFILL_RANGES_SQL = f"""
    WITH {REQUEST_DAYS},
    runs AS (
        SELECT *,
               calendar_day - (dense_rank() OVER (PARTITION BY list_id ORDER BY calendar_day))::INT
                   AS run
        FROM request_days
    )
    SELECT list_id, min(calendar_day) AS range_start, max(calendar_day) AS range_end,
           count(DISTINCT request_id) AS requests,
           count(*) - count(DISTINCT calendar_day) AS days_saved
    FROM runs GROUP BY list_id, run
"""
