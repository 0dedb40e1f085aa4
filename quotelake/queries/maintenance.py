"""Queries for data quality checks, corrections and revision history."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import sessions
from quotelake.operators import deliveries, quality
from quotelake.plans import maintenance
from quotelake.queries.common import (
    BARS,
    DELIVERIES,
    FINITE_MEASURES,
    MEASURE_NAMES,
    QUOTES,
    indicators_cte,
    lake_with_raw_layer,
)
from quotelake.schemas import INDICATORS, MEASURES
from quotelake.sources.indicator_table import IndicatorTable, daily_closes
from quotelake.sources.lake import scratch_lake
from quotelake.sources.raw_layer import RawLayer
from quotelake.sources.tables import read_as_stored, read_table


def validate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the observed value and pass/fail result of each refine check per raw partition."""
    return maintenance.check_raw_layer(read_as_stored(spark, tables_dir, "raw_quotes"))


VALIDATE_QUOTES_SQL = f"""
    WITH {QUOTES},
    filed AS (SELECT coalesce(dt, 'NaT') AS dt, ticker, trade_date FROM quotes),
    days AS (
        SELECT dt, max(trade_date) AS last_day, count(trade_date) AS dated_rows,
               count(DISTINCT ticker) AS tickers, count(*) - count(trade_date) AS null_dates,
               count(*) FILTER (trade_date::VARCHAR <> dt) AS dt_mismatches
        FROM filed GROUP BY dt
    ),
    lookbacks AS (
        SELECT days.dt, count(*) AS lookback_rows, count(*) FILTER (past.dt = days.dt) AS day_rows
        FROM days JOIN (SELECT DISTINCT dt, ticker FROM filed) present USING (dt)
        JOIN filed past
          ON past.ticker = present.ticker AND past.trade_date BETWEEN last_day - 7 AND last_day
        GROUP BY days.dt
    ),
    repeats AS (
        SELECT dt, count(*) AS repeated_keys FROM (
            SELECT dt FROM filed WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
            GROUP BY dt, ticker, trade_date HAVING count(*) > 1
        ) GROUP BY dt
    )
    SELECT dt, check_name, coalesce(n, 0) AS observed,
           if(check_name IN ('null_dates', 'dt_mismatches', 'repeated_keys'),
              observed = 0, observed > 0) AS passed
    FROM (SELECT * FROM days LEFT JOIN lookbacks USING (dt) LEFT JOIN repeats USING (dt))
    UNPIVOT INCLUDE NULLS (n FOR check_name IN (
        dated_rows, tickers, lookback_rows, day_rows, null_dates, dt_mismatches, repeated_keys
    ))
"""


def stale_refined_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the days that need reprocessing due to late-arriving rows in their lookback window."""
    return quality.stale_days(read_table(spark, tables_dir, "raw_quotes"))


STALE_REFINED_DAYS_SQL = f"""
    WITH {QUOTES},
    runs AS (SELECT dt, max(trade_date) AS last_day, max(quote_id) AS ran FROM quotes GROUP BY dt)
    SELECT runs.dt, count(*) AS late_rows, count(DISTINCT ticker) AS tickers
    FROM runs JOIN quotes ON trade_date BETWEEN last_day - 7 AND last_day
    WHERE quote_id > ran AND ticker IS NOT NULL GROUP BY runs.dt
"""


def quarantine_bad_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw rows into valid and invalid, and return the invalid rows with all failed checks."""
    raw = read_table(spark, tables_dir, "raw_quotes")
    quarantined = maintenance.quarantine_bad_bars(raw, scratch_lake(spark))
    return quarantined.select("quote_id", "ticker", "dt", "faults")


QUARANTINE_BAD_BARS_SQL = f"""
    SELECT quote_id, ticker, dt, concat_ws(',',
        if(ticker IS NULL OR ticker = '', 'no_ticker', NULL),
        if(date IS NULL, 'no_date', NULL),
        if(dt <> strftime(date, '%Y-%m-%d'), 'wrong_dt', NULL),
        if(close IS NULL, 'no_close', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'bad_price', NULL),
        if(low > high OR open > high OR close > high OR open < low OR close < low,
           'bad_range', NULL),
        if(volume < 0, 'bad_volume', NULL)
    ) AS faults
    FROM (SELECT quote_id, ticker, dt, date, {FINITE_MEASURES} FROM raw_quotes) WHERE faults <> ''
"""


def compact_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the raw layer to one row per ticker and day, and reconcile the row counts."""
    return maintenance.compact_raw_layer(spark, lake_with_raw_layer(spark, tables_dir))


COMPACT_RAW_LAYER_SQL = f"""
    WITH {QUOTES},
    fates AS (
        SELECT coalesce(dt, 'NaT') AS old_dt, trade_date::VARCHAR AS new_dt,
               CASE WHEN ticker IS NULL OR date IS NULL THEN 'rejected'
                    WHEN quote_id = max(quote_id) OVER (PARTITION BY ticker, trade_date) THEN 'kept'
                    ELSE 'superseded' END AS fate
        FROM quotes
    ),
    touched AS (SELECT *, unnest(list_distinct([old_dt, if(fate = 'kept', new_dt, NULL)])) AS dt
                FROM fates)
    SELECT dt, count(*) FILTER (dt = old_dt) AS rows_before,
           count(*) FILTER (fate = 'rejected') AS rejected,
           count(*) FILTER (fate = 'superseded') AS superseded,
           count(*) FILTER (fate = 'kept' AND dt <> new_dt) AS moved_out,
           count(*) FILTER (fate = 'kept' AND dt <> old_dt) AS moved_in,
           count(*) FILTER (fate = 'kept' AND dt = new_dt) AS rows_after
    FROM touched GROUP BY dt
"""


def merge_vendor_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the latest vendor bars into a raw layer, and return each row with its merge action."""
    lake = scratch_lake(spark)
    layer = RawLayer(spark, lake.raw)
    raw, updates = (
        read_table(spark, tables_dir, name) for name in ("raw_quotes", "vendor_bars")
    )
    layer.import_quotes(deliveries.latest_bar_versions(raw, "quote_id"))
    changes = maintenance.merge_vendor_corrections(updates, lake)
    join_keys = ["ticker", "date"]
    merged = layer.read().join(changes.select(*join_keys, "action"), join_keys, "left")
    return merged.select(*join_keys, *MEASURES, "dt", "action").fillna(
        {"action": "unchanged"}
    )


MERGE_VENDOR_CORRECTIONS_SQL = f"""
    WITH {QUOTES}, {DELIVERIES},
    stored AS (
        SELECT ticker, date, struct_pack({MEASURE_NAMES}) AS old_bar FROM quotes
        WHERE ticker IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY quote_id DESC) = 1
    ),
    sent AS (SELECT ticker, date, struct_pack({MEASURE_NAMES}) AS new_bar FROM last_deliveries)
    SELECT ticker, date, unnest(coalesce(new_bar, old_bar)), strftime(date, '%Y-%m-%d') AS dt,
           CASE WHEN old_bar IS NULL THEN 'inserted'
                WHEN new_bar IS NOT NULL AND new_bar IS DISTINCT FROM old_bar THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM stored FULL JOIN sent USING (ticker, date)
"""


def refresh_stale_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build indicators from raw closes, apply vendor corrections, and return the refreshed rows."""
    table = IndicatorTable(spark, scratch_lake(spark).indicators)
    table.rebuild(daily_closes(read_table(spark, tables_dir, "raw_quotes"), "quote_id"))
    corrections = read_table(spark, tables_dir, "vendor_bars")
    refreshed = maintenance.refresh_stale_indicators(corrections, table)
    return refreshed.select("ticker", "trade_date", "closing_price", *INDICATORS)


REFRESH_STALE_INDICATORS_SQL = f"""
    WITH {BARS}, {DELIVERIES},
    sent AS (
        SELECT * FROM deliveries
        QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY arrival_id DESC) = 1
    ),
    closes AS (
        SELECT ticker, trade_date, if(arrival_id IS NULL, kept.close, sent.close) AS close,
               quote_id IS NULL
                   OR (arrival_id IS NOT NULL AND sent.close IS DISTINCT FROM kept.close) AS changed
        FROM last_quotes kept FULL JOIN sent USING (ticker, trade_date)
    ),
    {indicators_cte("closes")}
    SELECT * FROM indicators WHERE EXISTS (
        SELECT 1 FROM closes WHERE changed AND closes.ticker = indicators.ticker
        AND indicators.trade_date - closes.trade_date BETWEEN 0 AND 7
    )
"""


def bar_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the version history of each bar that the vendor revised."""
    return deliveries.revision_history(read_table(spark, tables_dir, "vendor_bars"))


BAR_REVISION_HISTORY_SQL = f"""
    WITH {DELIVERIES},
    numbered AS (
        SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY ticker, date) AS total,
               [open, high, low, close, volume]
                   IS DISTINCT FROM lag([open, high, low, close, volume]) OVER w AS opens
        FROM deliveries WINDOW w AS (PARTITION BY ticker, date ORDER BY arrival_id)
    )
    SELECT ticker, date, (row_number() OVER w)::INT AS version_no, close, volume,
           arrival_id AS from_arrival, lead(arrival_id) OVER w AS to_arrival,
           coalesce(lead(place) OVER w, total + 1) - place AS deliveries
    FROM numbered WHERE opens WINDOW w AS (PARTITION BY ticker, date ORDER BY arrival_id)
    QUALIFY count(*) OVER (PARTITION BY ticker, date) > 1
"""


def quotes_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each ticker's point-in-time close per download day, with its final value."""
    return deliveries.point_in_time_closes(read_table(spark, tables_dir, "vendor_bars"))


QUOTES_AS_KNOWN_SQL = f"""
    WITH {DELIVERIES},
    days AS (SELECT DISTINCT ticker, fetched_at::DATE AS as_of FROM deliveries),
    settled AS (
        SELECT *, first_value(close) OVER (
                   PARTITION BY ticker, date ORDER BY fetched_at DESC, arrival_id DESC
               ) AS final_close
        FROM deliveries
    )
    SELECT ticker, as_of, date AS bar_date, close AS known_close, final_close
    FROM days JOIN settled USING (ticker) WHERE fetched_at::DATE <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY ticker, as_of ORDER BY date DESC, fetched_at DESC, arrival_id DESC
    ) = 1
"""


def missing_session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each ticker's session gaps, and count the sessions recoverable from vendor bars."""
    return sessions.missing_session_gaps(
        read_table(spark, tables_dir, "raw_quotes"),
        read_table(spark, tables_dir, "vendor_bars"),
    )


MISSING_SESSION_GAPS_SQL = f"""
    WITH {BARS}, {DELIVERIES},
    sessions AS (SELECT date::DATE AS day FROM raw_quotes UNION SELECT date::DATE FROM vendor_bars),
    spans AS (
        SELECT ticker, trade_date AS after,
               lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS before
        FROM bars
    ),
    offers AS (
        SELECT DISTINCT ticker, trade_date AS day, 1 AS offer FROM deliveries WHERE close > 0
    )
    SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_sessions,
           count(offer) AS recoverable
    FROM spans JOIN sessions ON day > after AND day < before LEFT JOIN offers USING (ticker, day)
    GROUP BY ticker, after
"""
