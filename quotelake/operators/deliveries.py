"""Process vendor deliveries, in which each bar arrives multiple times and may be revised."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import day_label
from quotelake.operators.dedup import HAS_KEY, deduplicate_by_key, deduplicate_bars
from quotelake.operators.normalize import add_partition_columns, cast_measures
from quotelake.operators.skew import slice_skewed_groups, with_lags, with_running_totals
from quotelake.schemas import MEASURES

# Adjusted close is excluded: it changes with every dividend, which is not a revision of the bar.
_VERSIONED_COLUMNS = ("open", "high", "low", "close", "volume")
_BAR_KEY = ["ticker", "date"]


def latest_bar_versions(df: DataFrame, order: str = "arrival_id") -> DataFrame:
    """Return the latest version of each bar, with partition columns derived from its date."""
    latest = deduplicate_bars(df.select(order, *_BAR_KEY, *MEASURES), order)
    return add_partition_columns(cast_measures(latest))


def compare_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming bar with its upsert ``action``: inserted, updated or unchanged.

    Both sides must have at most one row per ticker and timestamp.
    """
    measures = F.struct(*MEASURES)
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.equal_null(measures, "stored"), "unchanged")
        .otherwise("updated")
    )
    stored_measures = stored.select(*_BAR_KEY, measures.alias("stored"))
    return (
        incoming.join(stored_measures, _BAR_KEY, "left")
        .withColumn("action", action)
        .drop("stored")
    )


def run_summaries(deliveries: DataFrame) -> DataFrame:
    """Summarize each download run: days covered and counts of rows, tickers, empty and new bars."""
    arrivals = (
        cast_measures(deliveries)
        .withColumn("empty", F.isnull(F.coalesce(*MEASURES)))
        .select("arrival_id", "run_id", "fetched_at", *_BAR_KEY, "empty")
        .distinct()
    )
    run_stats = arrivals.groupBy("run_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.count("*").alias("row_count"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_if("empty").alias("empty_bars"),
    )
    run_days = (
        deliveries.select("run_id", F.to_date("date").alias("day"))
        .distinct()
        .groupBy("run_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list(day_label("day"))), ",").alias(
                "days"
            )
        )
    )
    new_bar_counts = (
        deliveries.filter(HAS_KEY)
        .groupBy(*_BAR_KEY)
        .agg(F.min_by("run_id", "arrival_id").alias("run_id"))
        .groupBy("run_id")
        .count()
    )
    return (
        run_stats.join(run_days, "run_id")
        .join(new_bar_counts, "run_id", "left")
        .withColumn("new_bars", F.zeroifnull("count"))
        .select(
            "run_id",
            "started_at",
            "row_count",
            "tickers",
            "days",
            "empty_bars",
            "new_bars",
        )
    )


def revision_history(deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of revised bars, with validity ranges given as arrival IDs."""
    order = ["arrival_id"]
    valid_deliveries = cast_measures(deliveries.filter(HAS_KEY)).select(
        *_BAR_KEY, *order, *_VERSIONED_COLUMNS
    )
    arrivals = valid_deliveries.distinct().select(
        *_BAR_KEY, *order, F.struct(*_VERSIONED_COLUMNS).alias("bar")
    )
    lagged = with_lags(
        slice_skewed_groups(arrivals, _BAR_KEY, order, valid_deliveries),
        _BAR_KEY,
        order,
        ["bar"],
        1,
    )
    flagged = lagged.withColumn("opens", F.expr("NOT bar <=> bar_1"))
    numbered = with_running_totals(
        flagged, _BAR_KEY, order, {"version": F.expr("int(opens)")}
    )
    # A delivery that opens a version also closes the previous one, so emit a row for both.
    versions = numbered.selectExpr(
        "*",
        "explode(if(opens AND version > 1, array(version, version - 1), array(version))) AS n",
    )
    same_version_filter = "FILTER (WHERE n = version)"
    return (
        versions.groupBy(*_BAR_KEY, F.expr("int(n) AS version_no"))
        .agg(
            F.expr(f"max(bar.close) {same_version_filter} AS close"),
            F.expr(f"max(bar.volume) {same_version_filter} AS volume"),
            F.expr("min(arrival_id) AS from_arrival"),
            F.expr("max(arrival_id) FILTER (WHERE n < version) AS to_arrival"),
            F.expr(f"count(*) {same_version_filter} AS deliveries"),
        )
        .filter("version_no > 1 OR to_arrival IS NOT NULL")
    )


def point_in_time_closes(deliveries: DataFrame) -> DataFrame:
    """Return each ticker's latest close as of the end of each download day, and its final value."""
    closes = cast_measures(deliveries.filter(HAS_KEY), ["close"]).select(
        *_BAR_KEY, "fetched_at", "arrival_id", "close"
    )
    latest_bar = F.max(F.struct("date", "fetched_at", "arrival_id", "close"))
    as_of_closes = (
        closes.groupBy("ticker", F.to_date("fetched_at").alias("as_of"))
        .agg(latest_bar.alias("bar"))
        .withColumn(
            "bar", F.max("bar").over(Window.partitionBy("ticker").orderBy("as_of"))
        )
        .selectExpr("ticker", "as_of", "bar.date", "bar.close AS known_close")
    )
    final_closes = deduplicate_by_key(closes, _BAR_KEY, "fetched_at", "arrival_id")
    return as_of_closes.join(final_closes, _BAR_KEY).selectExpr(
        "ticker", "as_of", "date AS bar_date", "known_close", "close AS final_close"
    )
