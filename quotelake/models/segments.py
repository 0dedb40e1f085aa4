"""Cluster tickers into segments by price movement and liquidity.

Uses k-means initialized from liquidity quantile buckets. Unlike random initialization, this makes
the result reproducible and guarantees clusters at least as compact as those buckets. Each
iteration is a single aggregation that returns one row per segment.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.bars import daily_returns
from quotelake.analytics.series import MIN_RETURNS, RETURN_LIMIT_PCT
from quotelake.errors import QuoteLakeError
from quotelake.runtime.scratch import materialize
from quotelake.runtime.tasks import arrow_schema

FEATURES = ("movement", "liquidity")

# k-means has converged once at most this fraction of the tickers would be reassigned.
_SETTLED_SHARE = 0.02
_MAX_ITERATIONS = 100

_MODEL = "segment int, centre array<double>, mean array<double>, scale array<double>"

Point = tuple[float, float]


def ticker_profiles(bars: DataFrame, min_bars: int = MIN_RETURNS) -> DataFrame:
    """Compute each ticker's mean absolute return and mean log turnover over bars with volume."""
    return (
        daily_returns(bars)
        .filter("volume > 0")
        .groupBy("ticker")
        .agg(
            F.expr(f"avg(least(abs(return_pct), {RETURN_LIMIT_PCT}D)) AS movement"),
            F.expr("avg(ln(close) + ln(volume)) AS liquidity"),
            F.count("*").alias("bars"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("bars")
    )


def ticker_segments(
    bars: DataFrame, model_path: str, num_segments: int = 5
) -> DataFrame:
    """Fit the segments, save their centres and the scaling, and label every profiled ticker."""
    profiles = materialize(ticker_profiles(bars), "profiles")
    fit_segments(profiles, num_segments).write.parquet(model_path)
    return assign_segments(profiles, model_path)


def assign_segments(profiles: DataFrame, model_path: str) -> DataFrame:
    """Assign each profile the ``segment`` of the nearest centre in the saved model."""
    model = sorted(profiles.sparkSession.read.parquet(model_path).collect())
    if not model:
        return profiles.withColumn("segment", F.lit(None).cast("int"))
    return profiles.withColumn(
        "segment", _nearest_centre_index([row.centre for row in model], model[0].scale)
    )


def fit_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Fit k-means and return each segment's ``centre`` with the feature ``mean`` and ``scale``."""
    quantiles = [i / num_segments for i in range(1, num_segments + 1)]
    count, mean, scale, boundaries = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURES)),
        F.array(
            *(
                F.expr(f"coalesce(nullif(stddev_pop({name}), 0), 1)")
                for name in FEATURES
            )
        ),
        F.percentile_approx("liquidity", quantiles),
    ).first()
    centres = _run_kmeans(profiles, count, scale, boundaries) if count else []
    rows = [
        {"segment": segment, "centre": centre, "mean": mean, "scale": scale}
        for segment, centre in enumerate(centres)
    ]
    return profiles.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(_MODEL))
    )


def _run_kmeans(
    profiles: DataFrame, count: int, scale: Point, boundaries: list[float]
) -> list[Point]:
    """Run Lloyd's algorithm until updating the centres would reassign few enough tickers."""
    liquidity_bucket = F.expr(
        " + ".join(f"int(liquidity > {boundary!r}D)" for boundary in boundaries)
    )
    centres = _reseed_empty_segments(
        profiles, _update_centres(profiles, liquidity_bucket)[0], scale, len(boundaries)
    )
    means, _ = _update_centres(profiles, _nearest_centre_index(centres, scale))
    for _ in range(_MAX_ITERATIONS):
        new_centres = _reseed_empty_segments(profiles, means, scale, len(boundaries))
        no_empty_segments = len(means) == len(centres)
        means, num_reassigned = _update_centres(
            profiles,
            _nearest_centre_index(new_centres, scale),
            _nearest_centre_index(centres, scale),
        )
        if no_empty_segments and num_reassigned <= _SETTLED_SHARE * count:
            return centres
        centres = new_centres
    raise QuoteLakeError(f"the segments did not settle in {_MAX_ITERATIONS} iterations")


def _update_centres(
    profiles: DataFrame, segment: Column, before: Column | None = None
) -> tuple[list[Point], int]:
    """Return each non-empty segment's mean and the number of tickers reassigned from ``before``."""
    rows = (
        profiles.groupBy(segment.alias("segment"))
        .agg(
            F.array(*map(F.avg, FEATURES)).alias("mean"),
            F.count_if(segment != before).alias("n"),
        )
        .collect()
    )
    return [row.mean for row in sorted(rows)], sum(row.n for row in rows)


def _reseed_empty_segments(
    profiles: DataFrame, centres: list[Point], scale: Point, num_segments: int
) -> list[Point]:
    """Reseed each empty segment at the ticker farthest from its nearest centre."""
    while len(centres) < num_segments:
        distance = F.array_min(_squared_distances(centres, scale))
        max_distance, point = profiles.agg(
            F.max(F.struct(distance, F.array(*FEATURES)))
        ).first()[0]
        if max_distance < 1e-18:
            break
        centres = [*centres, point]
    return centres


def _squared_distances(centres: list[Point], scale: Point) -> Column:
    def squared_distance_sql(centre: Point) -> str:
        dimensions = zip(FEATURES, centre, scale)
        return " + ".join(
            f"pow(({name} - {coord!r}D) / {std!r}D, 2)"
            for name, coord, std in dimensions
        )

    return F.expr(f"array({', '.join(map(squared_distance_sql, centres))})")


def _nearest_centre_index(centres: list[Point], scale: Point) -> Column:
    distances = _squared_distances(centres, scale)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
