"""Next-session forecasts of direction and volume.

Features have no look-ahead. Each model is trained on samples whose label was known before the
cutoff, then saved and reloaded to score the samples on or after the cutoff.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.bars import (
    MAX_RETURN_GAP_DAYS,
    ticker_date_window,
    with_returns,
)
from quotelake.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Feature count of both the direction and the volume dataset.
_N_FEATURES = 5

# Scores are binned into this many buckets so that AUC can be computed without sorting the samples.
_SCORE_STEPS = 10_000


@dataclass(frozen=True)
class Forecast:
    """Test set predictions, with an evaluation metric for the model and a naive baseline."""

    scored: DataFrame
    metric: str
    model: float | None
    baseline: float | None


def _trailing_mean(expr: str, n_sessions: int) -> Column:
    return F.avg(F.expr(expr)).over(ticker_date_window().rowsBetween(1 - n_sessions, 0))


def _train_test_split(
    dataset: DataFrame, cutoff: date, neutral_labels: list[float]
) -> list[DataFrame]:
    """Split the dataset into training and test sets at ``cutoff``.

    If the training set is empty, substitute zero-feature rows with ``neutral_labels`` so that an
    uninformative model can still be fitted.
    """
    dataset = materialize(dataset, "cases")
    train_df = dataset.filter(F.col("next_date") < cutoff)
    if train_df.isEmpty():
        log.warning("there is no case to learn from before %s", cutoff)
        placeholder_rows = [([0.0] * _N_FEATURES, label) for label in neutral_labels]
        train_df = dataset.sparkSession.createDataFrame(
            placeholder_rows, ["features", "label"]
        )
    splits = train_df, dataset.filter(F.col("trade_date") >= cutoff)
    return [df.withColumn("features", array_to_vector("features")) for df in splits]


def _roc_auc_scores(scored: DataFrame, *scores: Column) -> list[float | None]:
    """Compute the ROC AUC of each score column against ``went_up``. Scores must be in [0, 1]."""
    buckets = F.posexplode(
        F.array(*(F.floor(score * _SCORE_STEPS) for score in scores))
    )
    counts = (
        scored.select("went_up", buckets.alias("score", "step"))
        .groupBy("score", "step")
        .agg(
            F.expr("double(count_if(went_up)) AS ups"),
            F.expr("count_if(NOT went_up) AS others"),
        )
        .withColumn(
            "beaten", F.sum("others").over(Window.partitionBy("score").orderBy("step"))
        )
    )
    auc = F.expr("try_divide(sum(ups * (beaten - others / 2)), sum(ups) * sum(others))")
    aucs = dict(counts.groupBy("score").agg(auc).collect())
    return [aucs.get(i) for i in range(len(scores))]


def _log_metrics(forecast: Forecast) -> Forecast:
    log.info(
        "held-out %s: %s, baseline %s",
        forecast.metric,
        forecast.model,
        forecast.baseline,
    )
    return forecast


def build_direction_dataset(bars: DataFrame) -> DataFrame:
    """Build features and the ``went_up`` label for bars with both a current and a next return."""
    window = ticker_date_window()

    def cumulative_rate(condition: str) -> Column:
        return F.count_if(F.expr(condition)).over(window) / (
            F.count("move").over(window) + 1
        )

    # atan limits the influence of splits and bad prints on the fit while preserving order.
    returns = with_returns(bars).withColumn("move", F.expr("atan(return_pct / 5)"))
    features = F.array(
        "move",
        F.zeroifnull(F.lag("move").over(window)),
        _trailing_mean("move", 5),
        F.expr("double(move = 0)"),
        cumulative_rate("move = 0"),
    )
    return returns.select(
        "ticker",
        "trade_date",
        "return_pct",
        features.alias("features"),
        F.lead("trade_date").over(window).alias("next_date"),
        (F.lead("return_pct").over(window) > 0).alias("went_up"),
    ).filter("return_pct IS NOT NULL AND went_up IS NOT NULL")


def next_day_direction(bars: DataFrame, cutoff: date, model_path: str) -> Forecast:
    """Predict the probability that a ticker's next close is higher, using logistic regression.

    The baseline ranks samples by the current bar's return.
    """
    dataset = build_direction_dataset(bars).withColumn(
        "label", F.expr("double(went_up)")
    )
    train_df, test_df = _train_test_split(dataset, cutoff, neutral_labels=[0.0, 1.0])
    LogisticRegression(regParam=1e-3, tol=1e-5).fit(train_df).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(test_df)
    scored = predictions.withColumn("prob_up", vector_to_array("probability")[1])
    aucs = _roc_auc_scores(
        scored, F.col("prob_up"), F.expr("atan(return_pct) / pi() + 0.5")
    )
    result = scored.select("ticker", "trade_date", "prob_up", "went_up")
    return _log_metrics(Forecast(result, "area under the ROC curve", *aucs))


def build_volume_dataset(bars: DataFrame) -> DataFrame:
    """Build features and ``next_volume`` for traded bars followed by another within a week.

    Log volumes are centred on the ticker's trailing mean (``level``), so one model generalizes to
    tickers of any size, including those not seen in training.
    """
    window = ticker_date_window()
    traded = with_returns(bars).filter("volume > 0").withColumn("size", F.log("volume"))
    volume_stats = traded.withColumns(
        {
            "before": F.coalesce(F.lag("size").over(window), "size"),
            "week": _trailing_mean("size", 5),
            "level": _trailing_mean("size", 20),
            "ever": F.avg("size").over(window),
            "next_date": F.lead("trade_date").over(window),
            "next_volume": F.lead("volume").over(window),
        }
    )
    return volume_stats.filter(
        f"datediff(next_date, trade_date) <= {MAX_RETURN_GAP_DAYS}"
    ).selectExpr(
        "ticker",
        "trade_date",
        "volume",
        "level",
        """array(
            size - level, before - level, week - level, ever - level,
            coalesce(atan(abs(return_pct) / 5), 0)
        ) AS features""",
        "next_date",
        "next_volume",
    )


def volume_forecast(bars: DataFrame, cutoff: date, model_path: str) -> Forecast:
    """Predict each ticker's next volume, using linear regression on log volumes.

    The baseline carries the current bar's volume forward.
    """
    dataset = build_volume_dataset(bars).withColumn(
        "label", F.expr("ln(next_volume) - level")
    )
    train_df, test_df = _train_test_split(dataset, cutoff, neutral_labels=[0.0])
    LinearRegression(solver="normal", regParam=1e-4).fit(train_df).save(model_path)
    predictions = LinearRegressionModel.load(model_path).transform(test_df)
    scored = predictions.withColumn(
        "predicted_volume", F.expr("exp(level + prediction)")
    )
    log_errors = [
        f"ln({column}) - ln(next_volume)" for column in ("predicted_volume", "volume")
    ]
    rmsle = scored.selectExpr(
        *(f"sqrt(avg(pow({error}, 2)))" for error in log_errors)
    ).first()
    result = scored.select("ticker", "trade_date", "predicted_volume", "next_volume")
    return _log_metrics(Forecast(result, "root mean square log error", *rmsle))
