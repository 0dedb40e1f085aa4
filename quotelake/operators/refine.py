"""Transform normalized raw quotes into rows of the refined table.

Each daily partition (``dt``) is refined against the history ending on its ``last_day``, the latest
``trade_date`` among its rows. History is selected by date, regardless of which partition holds it.
``scope`` lists columns, such as a bucket, that separate independent lakes within one table.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.days import expand_days
from quotelake.functions.dates import date_parts
from quotelake.functions.numbers import percent_change
from quotelake.operators.indicators import (
    add_indicators,
    check_lookback,
    with_lagged_closes,
)
from quotelake.operators.normalize import cast_columns
from quotelake.operators.skew import SLICE, TASK, repartition_by_day
from quotelake.schemas import DAILY_AGG, DATE_PARTS, QUOTES, REFINED_TYPES


def processing_day(quotes: DataFrame) -> DataFrame:
    """Return one row with the latest ``trade_date`` and latest ``dt``, ignoring undated rows."""
    dated_df = quotes.filter("trade_date IS NOT NULL")
    return dated_df.agg(
        F.max("trade_date").alias("trade_date"), F.max("dt").alias("dt")
    )


def describe_days(quotes: DataFrame, lookback_days: int) -> DataFrame:
    """Return each partition's ``last_day`` and its count of rows with a ticker (``n_rows``).

    ``problem`` explains why a partition would produce no refined rows, and is otherwise null.
    """
    return quotes.groupBy("dt").agg(
        F.max("trade_date").alias("last_day"),
        F.count("ticker").alias("n_rows"),
        F.expr(f"""
            CASE
                WHEN count(trade_date) = 0 THEN 'no row has a date'
                WHEN count(ticker) = 0 THEN 'no row has a ticker'
                WHEN max(trade_date) FILTER (WHERE ticker IS NOT NULL)
                    >= date_sub(max(trade_date), {lookback_days}) THEN NULL
                ELSE 'no row with a ticker lies within the lookback'
            END AS problem
        """),
    )


def filter_lookback(
    quotes: DataFrame, last_days: Collection[date], lookback_days: int
) -> DataFrame:
    """Filter to rows dated on, or up to ``lookback_days`` before, any of ``last_days``."""
    required_days = expand_days(map(date.isoformat, last_days), lookback_days, 0)
    if not required_days:
        return quotes.limit(0)
    date_literals = [f"DATE '{day}'" for day in required_days]
    # Only the range predicate is pushed down to Parquet. The IN list drops gaps between lookbacks.
    in_range_df = quotes.filter(
        f"trade_date >= {date_literals[0]} AND trade_date <= {date_literals[-1]}"
    )
    has_gaps = (
        len(required_days) <= (max(last_days) - min(last_days)).days + lookback_days
    )
    return (
        in_range_df.filter(f"trade_date IN ({', '.join(date_literals)})")
        if has_gaps
        else in_range_df
    )


def filter_day(df: DataFrame, day: date | str) -> DataFrame:
    """Filter to a single ``dt`` partition."""
    return df.filter(F.col("dt") == str(day))


def refine_quotes(
    history: DataFrame,
    order: Sequence[str],
    lookback_days: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute indicators for the rows that have a ``last_day``; other rows only provide history.

    All days are processed in one pass: a row's preceding rows are the same whichever day is
    refined, and only the lookback cutoff (``horizon``) differs. ``order`` breaks ties between rows
    with the same ticker and ``trade_date``.
    """
    check_lookback(lookback_days)
    valid_df = history.filter("ticker IS NOT NULL AND trade_date IS NOT NULL")
    lagged_df = with_lagged_closes(valid_df, [*scope, "ticker"], order)
    horizon_df = lagged_df.withColumn("horizon", F.date_sub("last_day", lookback_days))
    refined_df = add_indicators(horizon_df.filter("trade_date >= horizon"))
    return refined_df.withColumns(date_parts("trade_date"))


def daily_aggregate(quotes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate closes and volumes by ``dt`` partition, date and ticker. All rows are counted."""
    return quotes.groupBy(*scope, "dt", *DATE_PARTS, "ticker").agg(
        F.avg("closing_price").alias("avg_close"),
        F.sum("volume").alias("sum_volume"),
        F.max("closing_price").alias("max_close"),
        F.min("closing_price").alias("min_close"),
        F.count("*").alias("row_count"),
    )


def conform_refined(
    df: DataFrame, dataset: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``dataset`` and conform to the refined schema, filling missing columns with null."""
    tagged_df = df.withColumn("dataset", F.lit(dataset))
    if dataset == DAILY_AGG:
        tagged_df = tagged_df.withColumn("trade_date", F.expr("try_cast(dt AS date)"))
    return cast_columns(tagged_df, REFINED_TYPES).select(*scope, *REFINED_TYPES)


def union_refined(
    quotes: DataFrame, scope: Sequence[str] = (), aggregates: DataFrame | None = None
) -> DataFrame:
    """Union the two datasets of the refined table: quotes and their daily aggregates.

    ``aggregates`` is computed from ``quotes`` if not provided.
    """
    if aggregates is None:
        aggregates = daily_aggregate(quotes, scope)
    aggregates = conform_refined(aggregates, DAILY_AGG, scope)
    return conform_refined(quotes, QUOTES, scope).unionByName(aggregates)


def union_refined_by_day(quotes: DataFrame, day_rows: Mapping[str, int]) -> DataFrame:
    """Union both refined datasets, repartitioned so that only a few tasks write each day.

    ``day_rows`` maps each ``dt`` partition to its approximate quote count.
    """
    # Derived columns are cheaper to recompute after the shuffle than to include in it.
    derived_cols = {
        "daily_return_pct": percent_change("closing_price", "prev_close"),
        **date_parts("trade_date"),
    }
    rebalanced_df = (
        quotes.drop(*derived_cols).hint("rebalance", "dt").withColumns(derived_cols)
    )
    return union_refined(rebalanced_df, aggregates=_aggregate_by_day(quotes, day_rows))


def _aggregate_by_day(quotes: DataFrame, day_rows: Mapping[str, int]) -> DataFrame:
    """Compute daily aggregates with a single shuffle for both the grouping and the write.

    A ticker normally has one row per day, so map-side aggregation would save nothing. Only skewed
    tickers are pre-aggregated, so that their duplicates do not overload one task.
    """
    if SLICE not in quotes.columns:
        return daily_aggregate(
            repartition_by_day(quotes, day_rows, "ticker"), [TASK]
        ).drop(TASK)
    non_skewed_aggs = _aggregate_by_day(
        quotes.filter(F.isnull(SLICE)).drop(SLICE), day_rows
    )
    skewed_aggs = daily_aggregate(quotes.filter(F.isnotnull(SLICE)))
    return non_skewed_aggs.unionByName(skewed_aggs.hint("rebalance", "dt"))
