"""Per-ticker GARCH(1,1) volatility models with variance targeting."""

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.analytics.series import flatten, return_vectors
from quotelake.runtime.session import shuffle_tasks

MIN_RETURNS = 100
MAX_PERSISTENCE = 0.999

# The likelihood can have several local optima, so start with a grid search over (alpha, beta),
# then refine around the best pair with a shrinking step size.
_GRID_STEPS = 20
_REFINEMENTS = 6

# Large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
_TICKERS_PER_BATCH = 64


def garch_volatility(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit ``alpha`` and ``beta`` by Gaussian MLE and forecast next-session volatility."""

    def fit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TICKERS_PER_BATCH):
                yield _fit_garch(batch.slice(start, _TICKERS_PER_BATCH))

    # Fix the partition count: fitting is far more expensive than the input size suggests.
    by_ticker = bars.repartition(shuffle_tasks(bars.sparkSession), "ticker")
    return return_vectors(by_ticker, min_returns).mapInArrow(
        fit_batches,
        "ticker string, observations bigint, alpha double, beta double, next_volatility_pct double",
    )


def _fit_garch(batch: pa.RecordBatch) -> pa.RecordBatch:
    returns, row_indices = flatten(batch, "values")
    lengths = np.bincount(row_indices)
    sq_returns = np.zeros((len(lengths), lengths.max()))
    sq_returns[np.arange(lengths.max()) < lengths[:, None]] = returns**2

    grid = [
        pair
        for pair in product(range(_GRID_STEPS), repeat=2)
        if sum(pair) < _GRID_STEPS
    ]
    best, variance = _select_best_params(
        sq_returns, lengths, np.tile(grid, (len(lengths), 1, 1)) / _GRID_STEPS
    )
    directions = np.array(list(product((0, -1, 1), repeat=2)))
    for refinement in range(1, _REFINEMENTS + 1):
        candidates = (best[:, None] + directions / (_GRID_STEPS << refinement)).clip(
            min=0
        )
        is_feasible = candidates.sum(axis=2, keepdims=True) <= MAX_PERSISTENCE
        best, variance = _select_best_params(
            sq_returns, lengths, np.where(is_feasible, candidates, best[:, None])
        )
    return pa.record_batch(
        {
            "ticker": batch["ticker"],
            "observations": lengths,
            "alpha": best[:, 0],
            "beta": best[:, 1],
            "next_volatility_pct": np.sqrt(variance),
        }
    )


def _select_best_params(
    sq_returns: np.ndarray, lengths: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ticker's lowest-loss (alpha, beta) candidate and its variance forecast."""
    alpha, beta = np.ascontiguousarray(candidates.transpose(2, 0, 1))
    long_run_variance = (sq_returns.sum(axis=1) / lengths)[:, None]
    omega = long_run_variance * (1 - alpha - beta)
    variance = long_run_variance * np.ones_like(alpha)
    loss = np.zeros_like(alpha)
    for t, sq_return in enumerate(sq_returns.T[:, :, None]):
        is_active = (t < lengths)[:, None]
        loss += is_active * (np.log(variance) + sq_return / variance)
        variance = np.where(
            is_active, omega + alpha * sq_return + beta * variance, variance
        )
    best_indices = np.arange(len(candidates)), loss.argmin(axis=1)
    return candidates[best_indices], variance[best_indices]
