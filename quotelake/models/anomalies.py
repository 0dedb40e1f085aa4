"""Anomaly scores for ranking likely bad prints.

Each ticker's baseline is the median and robust scale of four bar features, so the bad prints
themselves do not skew it. Scales are shrunk towards the market-wide scale, which stabilizes tickers
with few bars or flat prices. A bar's score is the Euclidean norm of its weighted robust z-scores.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.quality import FAULT_CONDITIONS
from quotelake.runtime.scratch import materialize
from quotelake.schemas import MEASURES

# A persistent jump is usually a split or news, so it is weighted far below a spike, which reverts
# on the next bar.
FEATURE_WEIGHTS = {"spike": 1.0, "jump": 0.25, "range": 1.0, "activity": 1.0}

# Invalid bars score at least this much, regardless of their features.
INVALID_BAR_SCORE = 100.0
_INVALID_BAR_REASONS = ("no_close", "bad_price", "bad_range", "bad_volume")

# Minimum price increment. One tick is a large move for a penny stock, but not an anomalous one.
TICK_SIZE = 0.01

# Weight of the market-wide prior on the scale, as an equivalent number of bars.
_PRIOR_BARS = 20

# The z-score of the 90th percentile of a normal distribution.
_P90_DEVIATIONS = 1.2816
_MIN_SPREAD = 1e-4


def _log_distance_expr(left: str, right: str) -> str:
    """Build SQL for the absolute log price ratio net of one tick; null unless both are positive."""
    net_diff = f"greatest(abs({left} - {right}) - {TICK_SIZE}D, 0)"
    return f"if({left} > 0 AND {right} > 0, log1p({net_diff} / least({left}, {right})), NULL)"


def bar_features(bars: DataFrame) -> DataFrame:
    """Compute log-scale features for each daily bar. Undefined features are null."""
    # Partition rows without a valid close separately so that lag and lead skip them.
    window = Window.partitionBy("ticker", F.col("close") > 0).orderBy("trade_date")
    with_neighbours = bars.withColumns(
        {
            "before": F.lag("close").over(window),
            "after": F.lead("close").over(window),
            "bar": F.struct(*MEASURES),
        }
    )
    prev_move = _log_distance_expr("close", "before")
    next_move = _log_distance_expr("close", "after")
    price_cols = "open, high, low, close"
    return with_neighbours.selectExpr(
        "ticker",
        "trade_date",
        "close",
        f"if((close - before) * (close - after) <= 0, 0, least({prev_move}, {next_move})) AS spike",
        f"{prev_move} AS jump",
        f"{_log_distance_expr(f'greatest({price_cols})', f'least({price_cols})')} AS range",
        "ln(volume) AS activity",
        f"{' OR '.join(FAULT_CONDITIONS[name] for name in _INVALID_BAR_REASONS)} AS impossible",
    )


def baseline_profiles(features: DataFrame) -> DataFrame:
    """Compute each feature's median (``*_centre``) and robust scale (``*_spread``) per ticker."""
    quantiles = features.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        *(
            F.percentile_approx(name, [0.5, 0.9], 1000).alias(name)
            for name in FEATURE_WEIGHTS
        ),
    )
    quantiles = materialize(quantiles, "quantiles")
    scales = {
        name: f"({name}[1] - {name}[0]) / {_P90_DEVIATIONS}" for name in FEATURE_WEIGHTS
    }
    medians = ", ".join(
        f"approx_percentile({scales[name]}, 0.5) AS {name}" for name in FEATURE_WEIGHTS
    )
    market_scales = quantiles.selectExpr(f"struct({medians})").scalar()

    def scale_expr(name: str) -> str:
        pooled = f"(bars * {scales[name]} + {_PRIOR_BARS} * market.{name}) / (bars + {_PRIOR_BARS})"
        return f"greatest({pooled}, {_MIN_SPREAD}D) AS {name}_spread"

    return quantiles.withColumn("market", market_scales).selectExpr(
        "ticker",
        *(f"{name}[0] AS {name}_centre" for name in FEATURE_WEIGHTS),
        *map(scale_expr, FEATURE_WEIGHTS),
    )


def anomalous_bars(bars: DataFrame) -> DataFrame:
    """Rank bars (one per ticker and day) by descending score; ``reason`` is the top contributor."""
    features = materialize(bar_features(bars), "traits")
    components = {
        name: f"coalesce({weight} * abs({name} - {name}_centre) / {name}_spread, 0)"
        for name, weight in FEATURE_WEIGHTS.items()
    }
    components["impossible"] = f"if(impossible, {INVALID_BAR_SCORE}D, 0)"
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in components)
    return (
        features.join(baseline_profiles(features), "ticker")
        .withColumns({name: F.expr(expr) for name, expr in components.items()})
        .selectExpr(
            "ticker",
            "trade_date",
            "close",
            f"sqrt({' + '.join(f'{name} * {name}' for name in components)}) AS score",
            f"CASE greatest({', '.join(components)}) {when_clauses} END AS reason",
        )
        .orderBy(F.desc("score"), "ticker", "trade_date")
    )
