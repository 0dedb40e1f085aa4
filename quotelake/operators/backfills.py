"""Resolve, validate and merge the date ranges of backfill requests, and report vendor coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import days_between, parse_day, week_start
from quotelake.operators.dedup import HAS_KEY
from quotelake.operators.skew import salted_join
from quotelake.operators.tickers import join_members, list_members


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add ``first_day``, ``last_day`` and, for invalid requests, a ``rejection`` reason.

    A blank start defaults to the Monday of the request's week, and a blank end to the request date.
    """

    def resolve_bound(column_name: str, default: Column) -> Column:
        return F.when(F.length(column_name) > 0, parse_day(column_name)).otherwise(
            default
        )

    request_date = F.to_date("requested_at")
    with_bounds = requests.withColumns(
        {
            "first_day": resolve_bound("start_date", week_start(request_date)),
            "last_day": resolve_bound("end_date", request_date),
        }
    )
    return with_bounds.withColumn(
        "rejection",
        F.expr("""
            CASE
                WHEN first_day IS NULL THEN 'invalid_start'
                WHEN last_day IS NULL THEN 'invalid_end'
                WHEN first_day > last_day THEN 'start_after_end'
            END
        """),
    )


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that have a valid date range, with their resolved bounds."""
    return resolve_requests(requests).filter("rejection IS NULL")


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that have an invalid date range, as submitted, with the reason."""
    return (
        resolve_requests(requests)
        .filter("rejection IS NOT NULL")
        .drop("first_day", "last_day")
    )


def calendar_days(requests: DataFrame) -> DataFrame:
    """Explode each accepted request into one row per day of its range, including weekends."""
    day = F.explode(days_between("first_day", "last_day")).alias("calendar_day")
    return accepted_requests(requests).select("request_id", "list_id", day)


def backfill_coverage(
    requests: DataFrame, ticker_lists: DataFrame, bars: DataFrame
) -> DataFrame:
    """Count the list members that have a bar on each requested day, and flag days with no data."""
    ticker_days = bars.filter(HAS_KEY).select(
        "ticker", F.to_date("date").alias("calendar_day")
    )
    join_keys = ["list_id", "calendar_day"]
    # Pre-aggregate by list and day to avoid a requests-by-members fan-out in the join.
    by_list_day = join_members(
        list_members(ticker_lists), ticker_days.distinct()
    ).groupBy(*join_keys)
    coverage = salted_join(
        calendar_days(requests), by_list_day.count(), join_keys, ["request_id"], "left"
    )
    return coverage.selectExpr(
        "request_id",
        "calendar_day",
        "coalesce(count, 0) AS tickers",
        "if(count > 0, 'processed', 'no_data') AS status",
    )


def merge_ranges(requests: DataFrame) -> DataFrame:
    """Merge each list's overlapping and adjacent requests into the fewest date ranges.

    Requests are pre-aggregated by start date, so a window partition has at most one row per day.
    """
    ranges = (
        accepted_requests(requests)
        .groupBy("list_id", "first_day")
        .agg(
            F.max("last_day").alias("last_day"),
            F.count("*").alias("requests"),
            F.expr("sum(datediff(last_day, first_day) + 1) AS days"),
        )
    )
    window = Window.partitionBy("list_id").orderBy("first_day")
    covered_until = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", F.datediff("first_day", covered_until) > 1)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("list_id", "run")
        .agg(
            F.min("first_day").alias("range_start"),
            F.max("last_day").alias("range_end"),
            F.sum("requests").alias("requests"),
            F.expr(
                "sum(days) - (datediff(max(last_day), min(first_day)) + 1) AS days_saved"
            ),
        )
        .drop("run")
    )
