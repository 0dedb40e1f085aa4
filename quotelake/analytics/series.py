"""Per-ticker time series stored as array columns, for NumPy processing inside Spark tasks.

A *series* is one row with a ``ticker``, its ``days`` in ascending order and the corresponding
``values``. Its length is bounded by the number of trading days.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.bars import daily_returns
from quotelake.functions import ColumnOrName, as_column
from quotelake.functions.numbers import clip

# Larger moves are mostly splits and bad prints, which would dominate any fit.
RETURN_LIMIT_PCT = 20.0
MIN_RETURNS = 60

# Number of values a task processes at a time. Working arrays use about 200 bytes per value.
SLICE_VALUES = 50_000

Batch = pa.RecordBatch | pa.Table


def collect_series(df: DataFrame, value_col: ColumnOrName) -> DataFrame:
    """Collect ``value_col`` into series. Expects one row per ticker and ``trade_date``."""
    point = F.struct(
        F.col("trade_date").alias("days"), as_column(value_col).alias("values")
    )
    points = df.groupBy("ticker").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return points.select("ticker", "points.days", "points.values")


def return_vectors(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Build clipped return series, dropping those shorter than ``min_returns`` or all zero."""
    series = collect_series(daily_returns(bars), clip("return_pct", RETURN_LIMIT_PCT))
    return series.filter(
        f"size(values) >= {min_returns} AND (array_max(values) > 0 OR array_min(values) < 0)"
    )


def iter_series_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``SLICE_VALUES`` values each, without splitting any series."""
    for batch in batches:
        lengths = batch["values"].value_lengths().to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // SLICE_VALUES
        starts = np.unique(slice_ids, return_index=True)[1].tolist()
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch[start:end]


def flatten(series: Batch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an array column, returning its elements and each element's parent row index."""
    arrays = series[column]
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    parent_idx = np.repeat(np.arange(len(arrays)), arrays.value_lengths().to_numpy())
    return arrays.flatten().to_numpy(zero_copy_only=False), parent_idx


def to_matrix(
    series: Batch, calendar: np.ndarray | None = None, absent: float = 0.0
) -> np.ndarray:
    """Build a series-by-day matrix over a sorted ``calendar`` (default: the days in the batch)."""
    days, parent_idx = flatten(series, "days")
    if calendar is None:
        calendar = np.unique(days)
    matrix = np.full((series.num_rows, len(calendar)), absent)
    matrix[parent_idx, np.searchsorted(calendar, days)] = flatten(series, "values")[0]
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def collect_calendar(series: DataFrame) -> np.ndarray:
    """Collect the sorted distinct days of all series to the driver."""
    days = series.select(F.explode("days").alias("day")).distinct().toArrow()
    return np.sort(days["day"].to_numpy())


def sum_over_partitions(
    series: DataFrame, batch_fn: Callable[[Batch], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of series and return the flattened element-wise sum.

    Each task computes a partial sum and a shuffle combines them, so the driver receives a single
    array regardless of the number of tasks.
    """

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(batch).ravel() for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"cell": np.arange(total.size), "amount": total})

    partial_sums = series.select("days", "values").mapInArrow(
        sum_batches, "cell bigint, amount double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    return totals.sort_by("cell")["amount"].to_numpy()
