"""Input helpers and SQL fragments shared by multiple queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics.bars import daily_bars
from quotelake.schemas import MEASURES
from quotelake.sources.lake import Lake, scratch_lake
from quotelake.sources.raw_layer import RawLayer
from quotelake.sources.tables import read_as_stored, read_table

REPORT_DAY = date(2026, 3, 11)


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``raw_quotes`` as cleaned daily bars."""
    return daily_bars(read_table(spark, tables_dir, "raw_quotes"))


def lake_with_raw_layer(spark: SparkSession, tables_dir: str) -> Lake:
    """Create a scratch lake and load all of ``raw_quotes`` into its raw layer."""
    lake = scratch_lake(spark)
    RawLayer(spark, lake.raw).import_quotes(
        read_as_stored(spark, tables_dir, "raw_quotes")
    )
    return lake


MEASURE_NAMES = ", ".join(MEASURES)
FINITE_MEASURES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in MEASURES
)

PARTITION_COLUMNS = """
    strftime(date, '%Y-%m-%d') AS dt,
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
"""

DAILY_RETURN = "(closing_price / nullif(prev_close, 0) - 1) * 100 AS daily_return_pct"

LISTS = r"""
    entries AS (
        SELECT pos, list_id, upper(regexp_replace(
            replace(ticker, 'ß', 'SS'),
            '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'
        )) AS ticker
        FROM ticker_lists
    ),
    members AS (SELECT DISTINCT list_id, ticker FROM entries WHERE ticker IS NOT NULL),
    universe AS (
        SELECT ticker, min(pos) AS first_pos FROM entries
        WHERE ends_with(ticker, '.SA') AND NOT contains(ticker, '?') AND length(ticker) >= 6
        GROUP BY ticker
    )
"""

QUOTES = f"""
    quotes AS (
        SELECT quote_id, ticker, date, date::DATE AS trade_date, {FINITE_MEASURES},
               coalesce(dt, strftime(date, '%Y-%m-%d')) AS dt, year, month, day
        FROM raw_quotes
    )
"""

DELIVERIES = f"""
    deliveries AS (
        SELECT DISTINCT arrival_id, fetched_at, ticker, date, date::DATE AS trade_date,
               {FINITE_MEASURES}
        FROM vendor_bars WHERE ticker IS NOT NULL AND date IS NOT NULL
    ),
    last_deliveries AS (
        SELECT * FROM deliveries
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY arrival_id DESC) = 1
    )
"""

BARS = f"""
    {QUOTES},
    last_quotes AS (
        SELECT * FROM quotes WHERE ticker IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY quote_id DESC) = 1
    ),
    bars AS (SELECT ticker, trade_date, {MEASURE_NAMES} FROM last_quotes WHERE close > 0),
    steps AS (
        SELECT *, lag(close) OVER w AS prev_close,
               if(trade_date - lag(trade_date) OVER w <= 7,
                  (close / lag(close) OVER w - 1) * 100, NULL) AS return_pct
        FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    ),
    returns AS (SELECT * FROM steps WHERE return_pct IS NOT NULL)
"""


def refined_cte(source: str, tiebreaker: str = "quote_id") -> str:
    """Build the ``refined`` CTE, refining each daily partition of ``source`` independently."""
    return f"""
        runs AS (SELECT dt AS run, max(trade_date) AS last_day FROM {source} GROUP BY dt),
        histories AS (
            SELECT *, open AS opening_price, close AS closing_price,
                   lag(close) OVER w AS prev_close,
                   avg(close) OVER (w ROWS 6 PRECEDING) AS ma7_close
            FROM runs JOIN {source} ON trade_date BETWEEN last_day - 7 AND last_day
            WHERE ticker IS NOT NULL
            WINDOW w AS (PARTITION BY run, ticker ORDER BY trade_date, {tiebreaker})
        ),
        refined AS (SELECT *, {DAILY_RETURN} FROM histories WHERE dt = run)
    """


def indicators_cte(source: str) -> str:
    """Build the ``indicators`` CTE. ``source`` must have one close per ticker and day."""
    return f"""
        frames AS (
            SELECT now.ticker, now.trade_date, now.close AS closing_price,
                   list(past.close ORDER BY past.trade_date DESC) AS closes
            FROM {source} now JOIN {source} past
              ON past.ticker = now.ticker AND now.trade_date - past.trade_date BETWEEN 0 AND 7
            GROUP BY ALL
        ),
        indicators AS (
            SELECT ticker, trade_date, closing_price, closes[2] AS prev_close, {DAILY_RETURN},
                   list_avg(closes[1:7]) AS ma7_close
            FROM frames
        )
    """
