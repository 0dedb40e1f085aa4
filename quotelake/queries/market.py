"""Queries for market-wide and per-list metrics."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import correlations, lists, market, summaries
from quotelake.queries.common import BARS, LISTS, read_bars
from quotelake.runtime.scratch import scratch_path
from quotelake.sources.tables import read_table

_LIST_RETURNS = f"""
    {LISTS}, {BARS},
    list_returns AS (
        SELECT list_id, trade_date, count(*) AS members, avg(return_pct) AS return_pct
        FROM members JOIN returns USING (ticker) GROUP BY list_id, trade_date
    )
"""

_PAIRS = f"""
    {LISTS}, {BARS},
    listed AS (SELECT *, return_pct AS r FROM members JOIN returns USING (ticker)),
    pairs AS MATERIALIZED (
        SELECT list_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days,
               if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
        FROM listed a JOIN listed b USING (list_id, trade_date)
        WHERE a.ticker < b.ticker GROUP BY 1, 2, 3 HAVING count(*) >= 60
    )
"""


def _lists_and_bars(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "ticker_lists"), read_bars(spark, tables_dir)


def top_movers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers of each session."""
    return market.top_movers_by_day(read_bars(spark, tables_dir))


TOP_MOVERS_BY_DAY_SQL = f"""
    WITH {BARS}
    SELECT trade_date, if(return_pct > 0, 'gainer', 'loser') AS side,
           (row_number() OVER (
               PARTITION BY trade_date, return_pct > 0 ORDER BY abs(return_pct) DESC, ticker
           ))::INT AS place,
           ticker, close, return_pct AS daily_return_pct
    FROM returns WHERE return_pct <> 0 QUALIFY place <= 10
"""


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute advancers, decliners, the advance-decline line and the median return per session."""
    return market.market_breadth(read_bars(spark, tables_dir))


MARKET_BREADTH_SQL = f"""
    WITH {BARS}
    SELECT trade_date, count(*) FILTER (return_pct > 0) AS advancers,
           count(*) FILTER (return_pct < 0) AS decliners,
           count(*) FILTER (return_pct = 0) AS unchanged,
           (sum(sum(sign(return_pct))) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line,
           median(return_pct) AS median_return_pct
    FROM returns GROUP BY trade_date
"""


def liquidity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank tickers by monthly turnover, with their individual and cumulative shares."""
    return market.liquidity_ranking(read_bars(spark, tables_dir))


LIQUIDITY_RANKING_SQL = f"""
    WITH {BARS},
    monthly AS (
        SELECT date_trunc('month', trade_date)::DATE AS month_start, ticker,
               sum(close * volume) AS turnover, count(*) AS sessions
        FROM bars WHERE volume > 0 GROUP BY ALL
    )
    SELECT *, row_number() OVER ranked AS place,
           turnover / sum(turnover) OVER whole * 100 AS share_pct,
           sum(turnover) OVER ranked / sum(turnover) OVER whole * 100 AS cumulative_pct
    FROM monthly
    WINDOW whole AS (PARTITION BY month_start),
           ranked AS (PARTITION BY month_start ORDER BY round(turnover, 2) DESC, ticker)
"""


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each ticker's beta, alpha and R-squared against the equal-weight market."""
    return market.market_beta(read_bars(spark, tables_dir))


MARKET_BETA_SQL = f"""
    WITH {BARS},
    paired AS (
        SELECT ticker, return_pct AS y, avg(return_pct) OVER (PARTITION BY trade_date) AS x
        FROM returns
    )
    SELECT ticker, count(*) AS observations, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
           if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha_pct,
           if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
    FROM paired GROUP BY ticker HAVING count(*) >= 30
"""


def momentum_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the average next-month return for each decile of trailing three-month return."""
    return market.momentum_deciles(read_bars(spark, tables_dir))


MOMENTUM_DECILES_SQL = f"""
    WITH {BARS},
    ends AS (
        SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start,
               arg_max(close, trade_date) AS close
        FROM bars GROUP BY ALL
    ),
    cases AS (
        SELECT m0.month_start, m0.ticker, (m1.close / m4.close - 1) * 100 AS past,
               (m0.close / m1.close - 1) * 100 AS next
        FROM ends m0
        JOIN ends m1 ON m1.ticker = m0.ticker AND m1.month_start = m0.month_start - INTERVAL 1 MONTH
        JOIN ends m4 ON m4.ticker = m0.ticker AND m4.month_start = m0.month_start - INTERVAL 4 MONTH
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY past, ticker) - 1 AS i,
               count(*) OVER (PARTITION BY month_start) AS n
        FROM cases
    )
    SELECT month_start, (10 * i // n + 1)::INT AS decile, count(*) AS tickers,
           avg(past) AS past_return_pct, avg(next) AS next_return_pct
    FROM ranked GROUP BY ALL
"""


def list_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute an equal-weight, daily rebalanced price index for each list."""
    return lists.list_index(*_lists_and_bars(spark, tables_dir))


LIST_INDEX_SQL = f"""
    WITH {_LIST_RETURNS}
    SELECT *, 100 * product(1 + return_pct / 100) OVER (PARTITION BY list_id ORDER BY trade_date)
               AS index_level
    FROM list_returns
"""


def list_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each list's one-day 95% value at risk and expected shortfall."""
    return lists.list_value_at_risk(*_lists_and_bars(spark, tables_dir))


LIST_VALUE_AT_RISK_SQL = f"""
    WITH {_LIST_RETURNS},
    tails AS (
        SELECT list_id, count(*) AS days,
               list(return_pct ORDER BY return_pct)[1:ceil(count(*) / 20)::INT] AS worst
        FROM list_returns GROUP BY list_id HAVING count(*) >= 60
    )
    SELECT list_id, days, -worst[-1] AS var_pct, -list_avg(worst) AS shortfall_pct FROM tails
"""


def list_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise return correlations between the tickers in each list."""
    return correlations.list_correlations(*_lists_and_bars(spark, tables_dir))


LIST_CORRELATIONS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"


def strongest_partners(
    spark: SparkSession, tables_dir: str, count: int = 3
) -> DataFrame:
    """Return each ticker's ``count`` most correlated peers within each list."""
    return correlations.strongest_partners(*_lists_and_bars(spark, tables_dir), count)


STRONGEST_PARTNERS_SQL = f"""
    WITH {_PAIRS},
    sides AS (
        SELECT list_id, unnest([ticker_a, ticker_b]) AS ticker,
               unnest([ticker_b, ticker_a]) AS partner, common_days, correlation
        FROM pairs WHERE correlation IS NOT NULL
    )
    SELECT *, (row_number() OVER (
               PARTITION BY list_id, ticker ORDER BY round(correlation, 9) DESC, partner
           ))::INT AS place
    FROM sides QUALIFY place <= 3
"""


def correlation_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster listed tickers into the connected components of their correlation graph."""
    return correlations.correlation_clusters(*_lists_and_bars(spark, tables_dir))


CORRELATION_CLUSTERS_SQL = f"""
    WITH RECURSIVE {_PAIRS},
    links AS MATERIALIZED (
        SELECT DISTINCT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
        FROM pairs WHERE correlation >= 0.6
    ),
    reach AS (
        SELECT DISTINCT ticker, ticker AS here FROM members SEMI JOIN bars USING (ticker)
        UNION SELECT ticker, there FROM reach JOIN links USING (here)
    )
    SELECT ticker, min(here) AS cluster_name, count(*) AS cluster_size FROM reach GROUP BY ticker
"""


def approx_distinct_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch per download day, and estimate distinct tickers and bars from the sketches."""
    sketches = summaries.delivery_sketches(spark, scratch_path(spark, "sketches"))
    sketches.replace_days(
        summaries.summarize_days(read_table(spark, tables_dir, "vendor_bars"))
    )
    return summaries.distinct_bars(sketches.read())


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily return quantiles, per month and overall."""
    return summaries.return_quantiles(read_bars(spark, tables_dir))


def approx_heavy_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters: tickers that account for at least 2% of a download day's rows."""
    return summaries.heavy_tickers(read_table(spark, tables_dir, "vendor_bars"))


APPROX_HEAVY_TICKERS_SQL = """
    SELECT fetched_at::DATE AS fetch_day, ticker, count(*) AS approx_rows,
           (sum(count(*)) OVER (PARTITION BY fetch_day))::BIGINT AS day_rows
    FROM vendor_bars WHERE ticker IS NOT NULL GROUP BY fetch_day, ticker
    QUALIFY approx_rows * 50 >= day_rows
"""
