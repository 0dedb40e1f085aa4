"""Queries that fit models. Any saved models are written to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics.bars import deduplicate_raw_quotes
from quotelake.models import (
    anomalies,
    factor,
    forecasts,
    garch,
    peers,
    regimes,
    risk_parity,
    segments,
)
from quotelake.queries.common import read_bars
from quotelake.runtime.scratch import scratch_path
from quotelake.sources.tables import read_table

HELD_OUT_FROM = date(2026, 1, 1)


def market_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each ticker's loading on the dominant common factor of all returns."""
    return factor.market_factor(read_bars(spark, tables_dir))


def risk_parity_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute equal-risk-contribution weights for the members of each list."""
    ticker_lists = read_table(spark, tables_dir, "ticker_lists")
    return risk_parity.risk_parity_weights(ticker_lists, read_bars(spark, tables_dir))


def approx_nearest_peer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each ticker's market-wide nearest neighbor by returns, for use as a proxy or hedge."""
    return peers.nearest_peers(read_bars(spark, tables_dir))


def next_day_direction(
    spark: SparkSession, tables_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability of a higher next close for samples on or after ``cutoff``."""
    model_path = scratch_path(spark, "direction-model")
    return forecasts.next_day_direction(
        read_bars(spark, tables_dir), cutoff, model_path
    ).scored


def volume_forecast(
    spark: SparkSession, tables_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the next session's volume for samples on or after ``cutoff``."""
    model_path = scratch_path(spark, "volume-model")
    return forecasts.volume_forecast(
        read_bars(spark, tables_dir), cutoff, model_path
    ).scored


def garch_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each ticker's fitted GARCH(1,1) parameters and next-session volatility forecast."""
    return garch.garch_volatility(read_bars(spark, tables_dir))


def ticker_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster tickers into five segments by volatility and trading activity."""
    return segments.ticker_segments(
        read_bars(spark, tables_dir), scratch_path(spark, "segments")
    )


def anomalous_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest row per ticker and day with an anomaly score, most anomalous first."""
    return anomalies.anomalous_bars(
        deduplicate_raw_quotes(read_table(spark, tables_dir, "raw_quotes"))
    )


def market_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each session's regime (calm or turbulent) and its probability."""
    return regimes.market_regimes(read_bars(spark, tables_dir))
