"""Estimate the dominant common factor in ticker returns."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.analytics.series import (
    Batch,
    collect_calendar,
    return_vectors,
    sum_over_partitions,
    to_matrix,
    normalize_rows,
)
from quotelake.errors import QuoteLakeError
from quotelake.runtime.scratch import materialize

# Maximum size of the basis matrix sent to and returned by each task per pass: 8 MB.
MAX_BASIS_CELLS = 1 << 20

_TOLERANCE = 1e-11
_MAX_PASSES = 500


def market_factor(bars: DataFrame, max_cells: int = MAX_BASIS_CELLS) -> DataFrame:
    """Compute each ticker's loading on the first principal component of the unit return vectors.

    The sign is chosen so that the sum of the loadings is non-negative.
    """
    vectors = materialize(return_vectors(bars), "vectors")
    calendar = collect_calendar(vectors)
    factor = (
        _leading_eigenvector(vectors, calendar, max_cells) if len(calendar) else None
    )

    def compute_loadings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = normalize_rows(to_matrix(batch, calendar)) @ factor
            yield pa.record_batch(
                {"ticker": batch["ticker"], "loading": loadings.clip(-1, 1)}
            )

    return vectors.mapInArrow(compute_loadings, "ticker string, loading double")


def _leading_eigenvector(
    vectors: DataFrame, calendar: np.ndarray, max_cells: int
) -> np.ndarray:
    """Find the leading eigenvector of the days-by-days Gram matrix by subspace iteration.

    Each iteration is one pass over the tickers. For up to about four years of sessions the basis
    spans all days, so a single pass is exact.
    """
    n_days = len(calendar)
    subspace_dim = max(1, min(n_days, max_cells // n_days))
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((n_days, subspace_dim))
    ).Q

    def project(batch: Batch) -> np.ndarray:
        unit_vectors = normalize_rows(to_matrix(batch, calendar))
        return np.column_stack(
            [unit_vectors.T @ (unit_vectors @ basis), unit_vectors.sum(axis=0)]
        )

    for _ in range(_MAX_PASSES):
        sums = sum_over_partitions(vectors, project).reshape(n_days, subspace_dim + 1)
        gram_product = sums[:, :-1]
        vector_sum = sums[:, -1]
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        factor = basis @ eigenvectors[:, -1]
        residual = gram_product @ eigenvectors[:, -1] - eigenvalues[-1] * factor
        if np.linalg.norm(residual) <= _TOLERANCE * eigenvalues[-1]:
            return factor if factor @ vector_sum >= 0 else -factor
        basis = np.linalg.qr(gram_product).Q
    raise QuoteLakeError(f"the market factor did not settle in {_MAX_PASSES} passes")
