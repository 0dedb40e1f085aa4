"""Test models and estimates against brute-force NumPy references or holdout metrics."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quotelake.analytics import correlations
from quotelake.analytics.bars import daily_bars, deduplicate_raw_quotes
from quotelake.analytics.series import return_vectors
from quotelake.errors import QuoteLakeError
from quotelake.models import (
    anomalies,
    factor,
    forecasts,
    peers,
    regimes,
    risk_parity,
    segments,
)
from quotelake.queries import market, models
from quotelake.queries.common import BARS, LISTS, read_bars
from quotelake.runtime.scratch import materialize
from quotelake.sources.tables import read_table
from tests.builders import table, collect_sorted_tuples
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(statement, tables_dir):
    return run_sql(f"WITH {LISTS}, {BARS} {statement}", tables_dir).to_pandas()


def load_return_vectors(tables_dir, min_returns=60):
    """Return a ticker-by-day matrix of clipped returns, with NaN for missing values."""
    returns = query_to_pandas("SELECT * FROM returns", tables_dir)
    wide = returns.pivot(
        index="ticker", columns="trade_date", values="return_pct"
    ).clip(-20, 20)
    return wide[(wide.count(axis=1) >= min_returns) & (wide.abs().max(axis=1) > 0)]


def normalize_vectors(vectors):
    matrix = np.nan_to_num(np.asarray(vectors))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def simulate_raw_quotes(spark, returns, override_fn=lambda *_: {}):
    """Build raw quotes for tickers T000, T001, ... from the given daily percentage returns."""
    closes = 50 * np.cumprod(np.c_[np.ones(len(returns)), 1 + returns / 100], axis=1)
    days = pd.bdate_range("2025-06-02", periods=closes.shape[1])
    noise = np.random.default_rng(0).uniform(1.005, 1.02, closes.shape)
    rows = [
        {
            "quote_id": quote_id,
            "ticker": f"T{ticker:03}",
            "date": days[day],
            "high": close * noise[ticker, day],
            "low": close / noise[ticker, day],
            "close": close,
            "volume": 1000 * noise[ticker, day] ** 50,
            **override_fn(ticker, day, close),
        }
        for quote_id, ((ticker, day), close) in enumerate(np.ndenumerate(closes))
    ]
    return table(spark, "raw_quotes", rows)


def test_blockwise_correlations_partners_and_clusters_match_sql(spark, tables_dir):
    inputs = read_table(spark, tables_dir, "ticker_lists"), read_bars(spark, tables_dir)
    pairs = correlations.list_correlations(*inputs, block_size=3)
    assert_same_rows(pairs, run_sql(market.LIST_CORRELATIONS_SQL, tables_dir))
    partners = correlations.strongest_partners(*inputs, block_size=3)
    assert_same_rows(partners, run_sql(market.STRONGEST_PARTNERS_SQL, tables_dir))
    clusters = correlations.correlation_clusters(*inputs, block_size=3)
    assert_same_rows(clusters, run_sql(market.CORRELATION_CLUSTERS_SQL, tables_dir))


def test_correlation_is_numerically_stable_for_constant_and_near_constant_returns():
    wave = np.sin(np.arange(80.0))
    constant_on_overlap = np.r_[np.full(70, 0.1), wave[:10]]
    left = np.array([np.r_[wave[:70], [np.nan] * 10]])
    right = np.array([constant_on_overlap, 1e6 - wave / 8])
    overlap_days, actual = correlations.pairwise_pearson(left, right)
    assert overlap_days.tolist() == [[70, 70]]
    np.testing.assert_allclose(actual, [[np.nan, -1]], atol=1e-12)


@pytest.mark.parametrize("max_cells", [factor.MAX_BASIS_CELLS, 3000])
def test_factor_loadings_match_full_svd(spark, tables_dir, max_cells):
    vectors = load_return_vectors(tables_dir)
    unit_vectors = normalize_vectors(vectors)
    expected = unit_vectors @ np.linalg.svd(unit_vectors).Vh[0]
    bars = read_bars(spark, tables_dir)
    actual = factor.market_factor(bars, max_cells).orderBy("ticker").toPandas()
    assert list(actual.ticker) == list(vectors.index)
    np.testing.assert_allclose(
        actual.loading, expected * np.sign(expected.sum()), atol=1e-8
    )


@pytest.mark.parametrize(
    ("tables_dir", "max_task_members"),
    [("medium_tables", 1000), ("awkward_tables", 1000), ("awkward_tables", 6)],
    indirect=["tables_dir"],
)
def test_risk_parity_equalizes_risk_contributions(spark, tables_dir, max_task_members):
    lists = read_table(spark, tables_dir, "ticker_lists")
    bars = read_bars(spark, tables_dir)
    actual = risk_parity.risk_parity_weights(lists, bars, max_task_members).toPandas()
    vectors = load_return_vectors(tables_dir).fillna(0)
    members = query_to_pandas("SELECT * FROM members", tables_dir)
    members = members[members.ticker.isin(vectors.index)]
    assert sorted(zip(actual.list_id, actual.ticker)) == sorted(
        zip(members.list_id, members.ticker)
    )
    for _, portfolio in actual.groupby("list_id"):
        matrix = vectors.loc[portfolio.ticker].to_numpy()
        weights = portfolio.weight.to_numpy()
        risks = weights * (
            (matrix @ matrix.T * (0.9 + 0.1 * np.eye(len(portfolio)))) @ weights
        )
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(risks, risks.mean(), rtol=1e-10)


def check_peers(actual, tickers, unit_vectors, min_recall=0.9):
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    actual = actual.orderBy("ticker").toPandas()
    assert list(actual.ticker) == tickers
    for i, row in actual.dropna().iterrows():
        assert row.similarity == pytest.approx(
            similarities[i, tickers.index(row.peer)], abs=1e-9
        )
    max_similarity = similarities.max(axis=1)
    hits = (actual.similarity >= max_similarity - 0.02)[max_similarity >= 0.8]
    assert hits.sum() >= min_recall * len(hits)


def test_approx_nearest_peer_is_close_to_brute_force(spark, tables_dir):
    vectors = load_return_vectors(tables_dir)
    actual = models.approx_nearest_peer(spark, tables_dir)
    check_peers(actual, list(vectors.index), normalize_vectors(vectors))


def test_nearest_peers_has_high_recall_with_few_candidate_pairs_at_scale(spark):
    rng = np.random.default_rng(1)
    pairs = np.repeat(rng.normal(size=(1200, 70)), 2, axis=0) + 0.52 * rng.normal(
        size=(2400, 70)
    )
    sector = rng.normal(size=70) + 0.6 * rng.normal(size=(400, 70))
    duplicates = np.tile(rng.normal(size=70), (1200, 1))
    returns = np.r_[pairs, sector, duplicates] + 0.5 * rng.normal(size=70)
    closes = 50 * np.cumprod(np.c_[np.ones(4000), 1 + returns / 100], axis=1)
    tickers = [f"T{i:04}" for i in range(4000)]
    days = pd.date_range("2025-06-02", periods=71).date
    columns = {"ticker": np.repeat(tickers, 71), "trade_date": np.tile(days, 4000)}
    bars = spark.createDataFrame(pa.table(columns | {"close": closes.ravel()}))
    bars = materialize(bars, "bars")
    check_peers(peers.nearest_peers(bars), tickers, normalize_vectors(returns), 0.97)
    assert peers.candidate_pairs(return_vectors(bars)).count() <= 8 * 4000


def garch_loss(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    loss = 0
    for value in returns:
        loss = loss + np.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return loss, np.sqrt(variance)


def test_garch_fits_at_least_as_well_as_grid_search(spark, medium_tables):
    vectors = load_return_vectors(medium_tables, 100)
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    fits = models.garch_volatility(spark, medium_tables).collect()
    assert sorted(fit.ticker for fit in fits) == list(vectors.index)
    for fit in fits:
        returns = vectors.loc[fit.ticker].dropna().to_numpy()
        loss, volatility = garch_loss(returns, fit.alpha, fit.beta)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert loss <= garch_loss(returns, *grid)[0].min() + 1e-9
        assert fit.observations == len(returns)
        assert fit.next_volatility_pct == pytest.approx(volatility)


def test_segments_converge_and_beat_liquidity_quintiles(spark, tables_dir, tmp_path):
    actual = segments.ticker_segments(
        read_bars(spark, tables_dir), str(tmp_path / "model")
    )
    profiles_sql = f"""
        WITH {BARS}
        SELECT ticker, avg(least(abs(return_pct), 20)) AS movement,
               avg(ln(close * volume)) AS liquidity
        FROM returns WHERE volume > 0 GROUP BY ticker HAVING count(*) >= 60
    """
    assert_same_rows(actual.drop("segment"), run_sql(profiles_sql, tables_dir))
    actual = actual.orderBy("liquidity").toPandas()
    points = actual[["movement", "liquidity"]].apply(
        lambda col: (col - col.mean()) / col.std()
    )

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert compute_inertia(actual.segment) <= compute_inertia(
        np.arange(len(actual)) * 5 // len(actual)
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, tmp_path, distinct):
    profiles = spark.range(40).selectExpr(
        f"id % {distinct}D AS movement", "0.1D AS liquidity"
    )
    segments.fit_segments(profiles, 5).write.parquet(str(tmp_path / "model"))
    actual = segments.assign_segments(profiles, str(tmp_path / "model"))
    assert {row.segment for row in actual.collect()} == set(range(distinct))


def roc_auc(scores, labels):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(scores) - n_pos)
    )


def test_direction_forecast_auc_is_comparable_to_baseline(
    spark, medium_tables, tmp_path
):
    bars = read_bars(spark, medium_tables)
    forecast = forecasts.next_day_direction(
        bars, date(2026, 1, 1), str(tmp_path / "model")
    )
    holdout_sql = """
        SELECT ticker, trade_date, return_pct,
               lead(return_pct) OVER (PARTITION BY ticker ORDER BY trade_date) > 0 AS went_up
        FROM steps QUALIFY trade_date >= '2026-01-01'
    """
    pdf = (
        query_to_pandas(holdout_sql, medium_tables)
        .dropna()
        .merge(forecast.scored.toPandas(), how="outer")
    )
    assert pdf.notna().all(axis=None) and pdf.prob_up.between(0, 1).all()
    labels = pdf.went_up.astype(bool)
    model_auc, baseline_auc = (
        roc_auc(pdf[name], labels) for name in ("prob_up", "return_pct")
    )
    assert model_auc >= baseline_auc - 0.02
    assert (forecast.model, forecast.baseline) == pytest.approx(
        (model_auc, baseline_auc), abs=1e-3
    )


def test_volume_forecast_beats_naive_baseline(spark, medium_tables, tmp_path):
    bars = read_bars(spark, medium_tables)
    forecast = forecasts.volume_forecast(
        bars, date(2026, 1, 1), str(tmp_path / "model")
    )
    holdout_sql = """
        SELECT ticker, trade_date, volume, lead(volume) OVER w AS next_volume
        FROM bars WHERE volume > 0 WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
        QUALIFY trade_date >= '2026-01-01' AND lead(trade_date) OVER w - trade_date <= 7
    """
    pdf = query_to_pandas(holdout_sql, medium_tables).merge(
        forecast.scored.toPandas(), how="outer"
    )
    assert pdf.notna().all(axis=None)
    log_errors = (
        np.log(pdf[name] / pdf.next_volume) for name in ("predicted_volume", "volume")
    )
    model_rmse, baseline_rmse = (np.sqrt(np.mean(error**2)) for error in log_errors)
    assert model_rmse <= 0.95 * baseline_rmse
    assert (forecast.model, forecast.baseline) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


@pytest.mark.parametrize(
    "predict", [forecasts.next_day_direction, forecasts.volume_forecast]
)
def test_forecasts_have_no_lookahead_bias(spark, tmp_path, predict):
    returns = np.random.default_rng(2).normal(size=(5, 40))

    def perturb_after_cutoff(_ticker, day, close):
        return {"close": close * (1 + day % 3), "volume": 7.0} if day > 25 else {}

    cutoff = date(2025, 7, 7)
    variants = simulate_raw_quotes(spark, returns), simulate_raw_quotes(
        spark, returns, perturb_after_cutoff
    )
    scored = [
        predict(daily_bars(raw_df), cutoff, str(tmp_path / str(i))).scored
        for i, raw_df in enumerate(variants)
    ]
    first_day = [
        df.where(df.trade_date == cutoff).select(df.columns[:3]) for df in scored
    ]
    assert first_day[0].count() == 5
    assert_same_rows(*first_day)


def test_injected_anomalies_rank_above_stock_split(spark):
    def inject_anomalies(ticker, day, close):
        scale = (
            10
            if (ticker, day) == (0, 20)
            else 0.5 if ticker == 4 and day >= 30 else None
        )
        if scale:
            return {
                "close": close * scale,
                "high": close * scale * 1.01,
                "low": close * scale,
            }
        bad_values = {
            (1, 30): {"high": close / 2},
            (2, 40): {"close": None},
            (3, 9): {"high": close * 9},
        }
        return bad_values.get((ticker, day), {})

    raw_df = simulate_raw_quotes(
        spark, np.random.default_rng(3).normal(size=(8, 80)), inject_anomalies
    )
    scored = anomalies.anomalous_bars(deduplicate_raw_quotes(raw_df)).collect()
    assert len(scored) == 8 * 81 and all(np.isfinite(row.score) for row in scored)
    assert {row.ticker: row.reason for row in scored[:4]} == {
        "T000": "spike",
        "T001": "impossible",
        "T002": "impossible",
        "T003": "range",
    }


def test_recovers_simulated_regimes(spark):
    is_volatile = np.repeat([False, True, False, True], [50, 25, 40, 15])
    returns = np.random.default_rng(4).normal(size=(20, 130)) * np.where(
        is_volatile, 3, 1
    )
    actual = regimes.market_regimes(
        daily_bars(simulate_raw_quotes(spark, returns))
    ).toPandas()
    assert actual.probability.between(0.5, 1).all()
    assert (
        (actual.sort_values("trade_date").regime == "turbulent") == is_volatile
    ).mean() > 0.97


def get_high_volatility_sessions(regimes_df):
    turbulent = (
        regimes_df.toPandas().set_index("trade_date").sort_index().regime == "turbulent"
    )
    return turbulent, (turbulent & ~turbulent.shift(fill_value=False)).sum()


def test_regimes_track_market_volatility_and_ignore_price_outliers(spark):
    rng = np.random.default_rng(5)
    is_volatile = np.repeat([False, True, False, True, False], [80, 45, 90, 45, 60])
    returns = rng.normal(size=320) * np.where(is_volatile, 1.6, 0.8) + rng.normal(
        size=(40, 320)
    )
    outlier_mask = rng.random((40, 321)) < 0.004

    def inject_outliers(ticker, day, close):
        return {"close": 10 * close} if outlier_mask[ticker, day] else {}

    actual = regimes.market_regimes(
        daily_bars(simulate_raw_quotes(spark, returns, inject_outliers))
    )
    turbulent, n_episodes = get_high_volatility_sessions(actual)
    assert (turbulent == is_volatile).mean() > 0.85 and n_episodes <= 4


def test_few_turbulent_episodes_cover_most_volatile_months(spark, medium_tables):
    turbulent, n_episodes = get_high_volatility_sessions(
        models.market_regimes(spark, medium_tables)
    )
    market_returns = load_return_vectors(medium_tables).mean()
    volatile_months = (
        market_returns.groupby(lambda day: f"{day:%Y-%m}").std().nlargest(2).index
    )
    turbulent_rate = turbulent.groupby(
        lambda day: f"{day:%Y-%m}" in volatile_months
    ).mean()
    assert (
        turbulent_rate[True] > 0.7 and turbulent_rate[False] < 0.2 and n_episodes <= 4
    )


def test_fit_raises_on_non_convergence(spark, medium_tables, monkeypatch):
    monkeypatch.setattr(segments, "_SETTLED_SHARE", -1)
    for module, query in (
        (regimes, models.market_regimes),
        (segments, models.ticker_segments),
    ):
        monkeypatch.setattr(module, "_MAX_ITERATIONS", 1)
        with pytest.raises(QuoteLakeError, match="did not settle"):
            query(spark, medium_tables)


@pytest.mark.parametrize(
    "query",
    [
        models.anomalous_bars,
        models.market_regimes,
        models.next_day_direction,
        models.volume_forecast,
    ],
)
def test_dirty_quotes_get_finite_scores(spark, awkward_tables, query):
    numeric_pdf = (
        query(spark, awkward_tables).drop("close").toPandas().select_dtypes("number")
    )
    assert len(numeric_pdf) and np.isfinite(numeric_pdf).all(axis=None)


def test_forecasts_are_neutral_without_training_data(spark, small_tables):
    direction = models.next_day_direction(spark, small_tables, date(2000, 1, 1))
    assert collect_sorted_tuples(direction.select("prob_up").distinct()) == [(0.5,)]
    volume = models.volume_forecast(spark, small_tables, date(2000, 1, 1)).toPandas()
    assert len(volume) and volume.predicted_volume.between(0, np.inf, "neither").all()


def test_approx_distinct_counts_are_within_tolerance(spark, tables_dir):
    exact_sql = """
        SELECT period, count(*) AS row_count, count(DISTINCT ticker) AS tickers,
               count(DISTINCT (ticker, date)) AS bars
        FROM (SELECT *, unnest([day, day[:7], 'all']) AS period
              FROM (SELECT *, fetched_at::DATE::VARCHAR AS day FROM vendor_bars))
        WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY period
    """
    actual = market.approx_distinct_bars(spark, tables_dir).toPandas()
    pdf = query_to_pandas(exact_sql, tables_dir).merge(actual, how="outer")
    for name in ("tickers", "bars"):
        np.testing.assert_allclose(pdf[f"approx_{name}"], pdf[name], rtol=0.05)


def test_approx_quantiles_are_within_rank_tolerance(spark, tables_dir):
    returns = query_to_pandas(
        "SELECT strftime(trade_date, '%Y-%m') AS month, * FROM returns", tables_dir
    )
    periods = {"all": returns, **dict(list(returns.groupby("month")))}
    actual = market.approx_return_quantiles(spark, tables_dir).collect()
    assert sorted(row.period for row in actual) == sorted(periods)
    for row in actual:
        values = np.sort(periods[row.period].return_pct)
        assert row.observations == len(values)
        for quantile, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), row[2:]):
            rank = quantile * len(values)
            tolerance = 0.002 * len(values)
            rank_bounds = np.floor(rank - tolerance), np.ceil(rank + tolerance) + 1
            low, high = values[np.clip(rank_bounds, 1, len(values)).astype(int) - 1]
            assert low <= estimate <= high
