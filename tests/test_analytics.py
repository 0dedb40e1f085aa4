"""Edge-case tests for the analytics, checked against hand-computed or brute-force results."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from quotelake.analytics import correlations, market, smoothing, trend
from quotelake.analytics.bars import daily_bars, daily_returns
from quotelake.operators.notices import trigger_bursts
from tests.builders import march_datetime, raw_quotes, table, collect_sorted_tuples

START = date(1969, 12, 1)


def make_bars(spark, **closes_by_ticker):
    """Build clean daily bars from each ticker's closes, indexed by day offset from ``START``."""
    rows = [
        (ticker, START + timedelta(day), float(close))
        for ticker, closes in closes_by_ticker.items()
        for day, close in (
            closes.items() if isinstance(closes, dict) else enumerate(closes)
        )
    ]
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double")


def test_daily_bars_drops_day_when_latest_row_is_invalid(spark):
    rows = [
        {"quote_id": i, "ticker": "A", "date": timestamp, "close": close}
        for i, (timestamp, close) in enumerate(
            [(march_datetime(2, 9), 5), (march_datetime(2), 0), (march_datetime(3), 6)]
        )
    ]
    assert collect_sorted_tuples(
        daily_bars(table(spark, "raw_quotes", rows)), "close"
    ) == [(6,)]


def test_daily_returns_allow_gaps_of_at_most_seven_days(spark):
    returns = daily_returns(daily_bars(raw_quotes(spark, {"A": {1: 4, 8: 5, 16: 9}})))
    assert collect_sorted_tuples(returns, "day(trade_date)", "return_pct") == [(8, 25)]


def test_clustering_prunes_connected_pairs_without_missing_single_edges(
    spark, monkeypatch
):
    common_factor, pair_factor, *noise = np.random.default_rng(0).normal(
        size=(128, 120)
    )
    returns = {f"M{i:03}": common_factor + 0.2 * noise[i] for i in range(120)}
    # TAIL correlates only with BRIDGE; PAIR1 and PAIR2 correlate only with each other.
    returns |= {
        "BRIDGE": common_factor + 0.9 * noise[120],
        "TAIL": noise[120] + 0.2 * common_factor,
    }
    returns |= {
        "PAIR1": pair_factor + 0.2 * noise[121],
        "PAIR2": pair_factor + 0.2 * noise[122],
        "SOLO": noise[123],
    }
    bars = make_bars(
        spark, **{ticker: np.cumprod(1 + pct / 100) for ticker, pct in returns.items()}
    )
    tickers_df = spark.createDataFrame(
        [(1, ticker) for ticker in returns], "list_id long, ticker string"
    )
    map_tiles = correlations._map_tiles
    tile_counts = []

    def spy_map_tiles(tiles, *args):
        tile_counts.append(tiles.select("low", "high").distinct().count())
        return map_tiles(tiles, *args)

    monkeypatch.setattr(correlations, "_map_tiles", spy_map_tiles)
    clusters = correlations.correlation_clusters(tickers_df, bars, block_size=5)
    assert set(collect_sorted_tuples(clusters, "cluster_name", "cluster_size")) == {
        ("BRIDGE", 122),
        ("PAIR1", 2),
        ("SOLO", 1),
    }
    # Without pruning, comparing all pairs of the 25 blocks would take 325 tiles.
    assert sum(tile_counts) <= 100


def test_highs_and_lows_match_brute_force_window_scan(spark):
    rng = random.Random(0)
    closes = {day: rng.randint(1, 8) for day in range(400) if rng.random() < 0.5}
    expected = []
    for day, close in closes.items():
        window = {
            past_day: closes[past_day]
            for past_day in range(day - 10, day)
            if past_day in closes
        }
        for kind, sign in (("high", 1), ("low", -1)):
            if len(window) >= 3 and all(
                sign * (close - past_close) > 0 for past_close in window.values()
            ):
                extreme_day = max(
                    window, key=lambda past_day: (sign * window[past_day], past_day)
                )
                extreme_date = START + timedelta(extreme_day)
                expected.append(
                    (START + timedelta(day), kind, window[extreme_day], extreme_date)
                )
    actual = trend.yearly_highs_lows(
        make_bars(spark, A=closes), days=10, min_sessions=3
    )
    assert (
        len(expected) > 20
        and collect_sorted_tuples(actual.drop("ticker", "close")) == expected
    )


def test_highs_and_lows_ignore_null_keys_invalid_prices_and_duplicates(spark):
    raw = raw_quotes(
        spark, {"A": {2: 5, 3: None, 4: 0, 5: 6, 6: 6, 9: 4}, None: {2: 1, 3: 2}}
    )
    null_date_df = table(
        spark, "raw_quotes", [{"quote_id": 99, "ticker": "A", "close": 9}]
    )
    bars = daily_bars(raw.union(raw).union(null_date_df))
    assert collect_sorted_tuples(trend.yearly_highs_lows(bars, min_sessions=1)) == [
        ("A", date(2026, 3, 5), "high", 6, 5, date(2026, 3, 2)),
        ("A", date(2026, 3, 9), "low", 4, 5, date(2026, 3, 2)),
    ]
    assert collect_sorted_tuples(trend.yearly_highs_lows(bars.limit(0))) == []


def test_max_drawdown_uses_latest_peak_and_first_trough(spark):
    bars = make_bars(
        spark, falls=[8, 6, 8, 4, 4, 8, 4], rises=[1, 1, 2], stays_down=[2, 1]
    )
    days = [START + timedelta(day) for day in range(6)]
    assert collect_sorted_tuples(trend.max_drawdown(bars)) == [
        ("falls", -50, days[2], days[3], days[5]),
        ("rises", 0, None, None, None),
        ("stays_down", -50, days[0], days[1], None),
    ]


def test_constant_returns_have_zero_volatility(spark):
    bars = make_bars(spark, A=[3.0**day for day in range(22)])
    assert collect_sorted_tuples(trend.rolling_volatility(bars), "volatility_pct") == [
        (0,),
        (0,),
    ]


def test_rsi_starts_at_fifteenth_bar(spark):
    bars = make_bars(spark, flat=[5] * 15, rising=range(1, 16), short=range(1, 15))
    assert collect_sorted_tuples(smoothing.wilder_rsi(bars), "ticker", "rsi") == [
        ("flat", 50),
        ("rising", 100),
    ]
    assert smoothing.wilder_rsi(bars.filter("ticker = 'short'")).isEmpty()


@pytest.fixture
def many_histories(spark, monkeypatch):
    """Put 600 tickers x 300 bars in one partition; smoothing over 60,000 bars at once fails."""
    decay = smoothing._decay

    def decay_with_size_limit(values, *args):
        if len(values) > 60_000:
            raise MemoryError(f"{len(values)} bars at once")
        return decay(values, *args)

    monkeypatch.setattr(smoothing, "_decay", decay_with_size_limit)
    bars = spark.range(600 * 300, numPartitions=1).selectExpr(
        "format_string('T%03d', id div 300) AS ticker",
        "date_from_unix_date(int(id % 300)) AS trade_date",
        "double(1 + id * id % 997) AS close",
    )
    return bars.coalesce(1), 1.0 + np.arange(600 * 300).reshape(600, 300) ** 2 % 997


def collect_sorted_by_ticker_and_day(df):
    return df.toArrow().sort_by([("ticker", "ascending"), ("trade_date", "ascending")])


def test_rsi_processes_full_histories_in_bounded_batches(many_histories):
    bars, closes = many_histories
    gains_and_losses = np.stack([np.diff(closes), -np.diff(closes)]).clip(min=0)
    means = [gains_and_losses[..., :14].mean(axis=2)]
    for day in range(14, 299):
        means.append((13 * means[-1] + gains_and_losses[..., day]) / 14)
    avg_gain, avg_loss = np.stack(means, axis=2)
    actual = collect_sorted_by_ticker_and_day(smoothing.wilder_rsi(bars))
    np.testing.assert_allclose(
        actual["rsi"], (100 * avg_gain / (avg_gain + avg_loss)).ravel(), rtol=1e-9
    )


def test_ema_macd_processes_full_histories_in_bounded_batches(many_histories):
    def compute_ema(values, span):
        means = [values[:, 0]]
        for current in values.T[1:]:
            means.append(means[-1] + (current - means[-1]) * 2 / (span + 1))
        return np.stack(means, axis=1)

    bars, closes = many_histories
    fast_ema = compute_ema(closes, 12)
    slow_ema = compute_ema(closes, 26)
    expected = [
        fast_ema,
        slow_ema,
        fast_ema - slow_ema,
        compute_ema(fast_ema - slow_ema, 9),
    ]
    actual = collect_sorted_by_ticker_and_day(smoothing.ema_macd(bars))
    for column, values in zip(("ema12", "ema26", "macd", "macd_signal"), expected):
        np.testing.assert_allclose(actual[column], values.ravel(), rtol=1e-9, atol=1e-9)


@pytest.mark.usefixtures("tiny_groups")
def test_median_is_exact_when_ties_span_many_partitions(spark):
    closes = {f"T{i}": [4, 4 if i < 50 else 5] for i in range(100)}
    assert collect_sorted_tuples(
        market.market_breadth(make_bars(spark, **closes)).drop("trade_date")
    ) == [(50, 0, 50, 50, 12.5)]


def test_beta_is_null_when_market_returns_are_constant(spark):
    bars = make_bars(spark, A=[2.0**day for day in range(31)])
    assert collect_sorted_tuples(market.market_beta(bars)) == [
        ("A", 30, None, None, None)
    ]


def test_gap_of_exactly_five_minutes_does_not_split_burst(spark):
    after_timeout = march_datetime(8, 2, 13) + timedelta(microseconds=1)
    timestamps = [
        march_datetime(8, 1, 58),
        march_datetime(8, 2, 3),
        march_datetime(8, 2, 3),
        march_datetime(8, 2, 8),
        after_timeout,
    ]
    records = spark.createDataFrame(
        [("lake", "key", "2026-03-08", timestamp) for timestamp in timestamps],
        "bucket string, object_key string, dt string, received_at timestamp_ntz",
    )
    assert collect_sorted_tuples(
        trigger_bursts(records), "first_at", "last_at", "records"
    ) == [
        (march_datetime(8, 1, 58), march_datetime(8, 2, 8), 4),
        (after_timeout, after_timeout, 1),
    ]
