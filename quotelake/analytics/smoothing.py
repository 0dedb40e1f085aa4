"""Exponentially smoothed indicators computed over each ticker's full history.

A window function cannot reference its own previous output, so the recursion runs in pandas on the
full histories of a few tickers at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.analytics.series import collect_series, flatten, iter_series_batches

# Maps closes and their ticker indices to indicator columns for some or all of the input rows.
Smoother = Callable[[pd.Series, pd.Series], Sequence[pd.Series]]


def ema_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD and its signal line."""

    def compute_macd(closes: pd.Series, tickers: pd.Series) -> list[pd.Series]:
        fast_ema, slow_ema = (
            _decay(closes, tickers, 2 / (span + 1)) for span in (fast, slow)
        )
        return [
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            _decay(fast_ema - slow_ema, tickers, 2 / (signal + 1)),
        ]

    return _apply_smoother(
        bars, compute_macd, [f"ema{fast}", f"ema{slow}", "macd", "macd_signal"]
    )


def wilder_rsi(bars: DataFrame, sessions: int = 14) -> DataFrame:
    """Compute Wilder's RSI, starting at the first bar with ``sessions`` price changes available."""

    def compute_rsi(closes: pd.Series, tickers: pd.Series) -> list[pd.Series]:
        change = closes.groupby(tickers).diff()
        position = closes.groupby(tickers).cumcount()
        is_warmed_up = position >= sessions

        def wilder_smooth(changes: pd.Series) -> pd.Series:
            seeded = changes.where(
                position > sessions, changes.groupby(tickers).cumsum() / sessions
            )
            return _decay(seeded[is_warmed_up], tickers[is_warmed_up], 1 / sessions)

        avg_gain = wilder_smooth(change.clip(lower=0))
        avg_loss = wilder_smooth((-change).clip(lower=0))
        return [(100 * (avg_gain / (avg_gain + avg_loss))).fillna(50.0)]

    return _apply_smoother(bars, compute_rsi, ["rsi"])


def _decay(values: pd.Series, tickers: pd.Series, weight: float) -> pd.Series:
    """Compute each ticker's EMA with smoothing factor ``weight``, seeded with its first value."""
    if values.empty:
        return values
    return values.groupby(tickers).ewm(alpha=weight, adjust=False).mean().droplevel(0)


def _apply_smoother(
    bars: DataFrame, smoother: Smoother, output_cols: Sequence[str]
) -> DataFrame:
    def smooth_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_series_batches(batches):
            closes, parent_idx = flatten(batch, "values")
            indicators = smoother(pd.Series(closes), pd.Series(parent_idx))
            row_idx = indicators[0].index.to_numpy(np.int64)
            keys = [
                batch["ticker"].take(parent_idx[row_idx]),
                batch["days"].flatten().take(row_idx),
            ]
            arrays = [*keys, *map(pa.array, indicators)]
            yield pa.record_batch(arrays, ["ticker", "trade_date", *output_cols])

    schema = ", ".join(
        ["ticker string, trade_date date", *(f"{name} double" for name in output_cols)]
    )
    return collect_series(bars, "close").mapInArrow(smooth_batches, schema)
