"""Detect calm and turbulent market regimes with a two-state hidden Markov model.

Spark aggregates all bars into three features per session. The model is fitted on the driver to this
short series, whose length is bounded by the trading calendar.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.bars import daily_returns
from quotelake.analytics.series import RETURN_LIMIT_PCT
from quotelake.errors import QuoteLakeError
from quotelake.functions.numbers import clip

FEATURES = ("market_return_pct", "dispersion_pct", "relative_volume")

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-5

# Transition pseudo-counts for each state: a regime is expected to last about two months.
_PRIOR_SWITCHES = np.array([[200.0, 5.0], [5.0, 200.0]])
_SMOOTHING_SESSIONS = 11


def market_sessions(bars: DataFrame) -> DataFrame:
    """Compute the market return, return dispersion and relative volume of each session.

    The first two are the trimean and interquartile range of returns, which are robust to splits and
    bad prints. ``relative_volume`` is the mean log ratio of each ticker's volume to its geometric
    mean volume.
    """
    log_volume = F.log("volume")
    return (
        daily_returns(bars)
        .withColumn(
            "surge", log_volume - F.avg(log_volume).over(Window.partitionBy("ticker"))
        )
        .groupBy("trade_date")
        .agg(
            F.percentile_approx("return_pct", [0.25, 0.5, 0.75]).alias("q"),
            F.zeroifnull(F.avg("surge")).alias("relative_volume"),
        )
        .withColumn(
            "q", F.transform("q", lambda quartile: clip(quartile, RETURN_LIMIT_PCT))
        )
        .selectExpr(
            "trade_date",
            "(q[0] + 2 * q[1] + q[2]) / 4 AS market_return_pct",
            "q[2] - q[0] AS dispersion_pct",
            "relative_volume",
        )
    )


def market_regimes(bars: DataFrame) -> DataFrame:
    """Return each session's features, most likely ``regime`` and that regime's ``probability``."""
    sessions = market_sessions(bars).toArrow().sort_by("trade_date")
    features = np.column_stack([sessions[name].to_numpy() for name in FEATURES])
    p_turbulent = (
        turbulence_probabilities(features)
        if len(features) > 1
        else np.zeros(len(features))
    )
    regimes = pa.array(np.where(p_turbulent > 0.5, "turbulent", "calm"), pa.string())
    labelled = sessions.append_column("regime", regimes).append_column(
        "probability", pa.array(np.maximum(p_turbulent, 1 - p_turbulent))
    )
    return bars.sparkSession.createDataFrame(labelled)


def turbulence_probabilities(features: np.ndarray) -> np.ndarray:
    """Fit the HMM with Baum-Welch and return each session's posterior for the high-variance state.

    Each state has one variance each for market return, dispersion and volume. Every feature is
    modelled as a single Gaussian draw with that variance, so only a large, sustained change
    triggers a regime switch, not a slow drift or a one-day outlier. The fit is initialized from the
    periods of high smoothed volatility.
    """
    returns, dispersion, volume = features.T
    squares = (
        np.column_stack([returns - np.median(returns), dispersion, np.exp(volume)]) ** 2
        + 1e-12
    )
    scaled = squares / squares.mean(axis=0)
    smoothed = (
        pd.Series(scaled.sum(axis=1))
        .rolling(_SMOOTHING_SESSIONS, 1, center=True)
        .mean()
    )
    posterior = np.where(
        (smoothed > smoothed.quantile(0.75)).to_frame(), [0.05, 0.95], [0.95, 0.05]
    )
    transition_counts = posterior[:-1].T @ posterior[1:]
    for _ in range(_MAX_ITERATIONS):
        # One pseudo-observation at the mean keeps the variances of an unvisited state well defined.
        variances = (posterior.T @ scaled + 1) / (posterior.sum(axis=0)[:, None] + 1)
        neg_log_likelihood = (scaled[:, None] / variances + np.log(variances)).sum(
            axis=2
        ) / 2
        likelihood = np.exp(
            neg_log_likelihood.min(axis=1, keepdims=True) - neg_log_likelihood
        )
        transition_counts = transition_counts + _PRIOR_SWITCHES
        transition_probs = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        previous, (posterior, transition_counts) = posterior, _forward_backward(
            likelihood, transition_probs
        )
        if np.abs(posterior - previous).max() < _TOLERANCE:
            return posterior[:, variances.prod(axis=1).argmax()]
    raise QuoteLakeError(f"the regimes did not settle in {_MAX_ITERATIONS} iterations")


def _forward_backward(
    likelihood: np.ndarray, transition_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior state probabilities per session and the expected transition counts."""
    forward = np.empty_like(likelihood)
    backward = np.ones_like(likelihood)
    scale = np.empty(len(likelihood))
    prior = np.full(2, 0.5)
    for t, emission in enumerate(likelihood):
        scale[t] = prior @ emission
        forward[t] = prior * emission / scale[t]
        prior = forward[t] @ transition_probs
    scaled_likelihood = likelihood / scale[:, None]
    for t in range(len(likelihood) - 1, 0, -1):
        backward[t - 1] = transition_probs @ (scaled_likelihood[t] * backward[t])
    transition_counts = transition_probs * (
        forward[:-1].T @ (scaled_likelihood * backward)[1:]
    )
    return (forward * backward).clip(0, 1), transition_counts
