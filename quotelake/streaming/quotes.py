"""Streaming jobs that merge price bars into date-partitioned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.dates import day_label
from quotelake.functions.numbers import is_positive
from quotelake.operators.dedup import HAS_KEY
from quotelake.operators.deliveries import latest_bar_versions
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS, check_lookback
from quotelake.operators.normalize import normalize_quotes
from quotelake.operators.skew import aggregate_in_bounded_tasks
from quotelake.operators.tickers import join_members, list_members
from quotelake.operators.union import union_batches
from quotelake.runtime.scratch import materialize
from quotelake.schemas import AGGREGATES, DATE_PARTS, to_ddl
from quotelake.sources.day_table import (
    DayTable,
    bar_days,
    distinct_days,
    collect_per_day,
)
from quotelake.sources.indicator_table import IndicatorTable, daily_closes
from quotelake.sources.lake import Lake
from quotelake.sources.raw_layer import RawLayer
from quotelake.streaming.batches import quarantine_batch, start_batch_stream

# Inclusive alert thresholds for a bar's close-to-open ratio.
ALERT_UP_RATIO = 1.05
ALERT_DOWN_RATIO = 0.95

_AGGREGATE_KEY = ["dt", *DATE_PARTS, "ticker"]
_MERGE_FUNCTIONS = {
    **dict.fromkeys(("sum_close", "sum_volume", "row_count", "closes"), "sum"),
    **dict.fromkeys(("max_close", "batch_id"), "max"),
    "min_close": "min",
}
_ALERT_KEY = ["list_id", "ticker", "trade_date", "direction"]


def upsert_raw(
    deliveries: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each bar into the raw layer, regardless of processing order.

    Rows without a ticker or a date go to ``quarantine/deliveries``.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine_batch(batch.filter(f"NOT ({HAS_KEY})"), lake, "deliveries", batch_id)
        RawLayer(batch.sparkSession, lake.raw).merge(
            latest_bar_versions(batch), bar_days(batch)
        )

    return start_batch_stream(deliveries, process_batch, lake, "upsert_raw", interval)


def refine_quotes(
    raw: DataFrame,
    lake: Lake,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the indicator table. Late rows also refresh subsequent dates."""
    check_lookback(lookback_days)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        table = IndicatorTable(batch.sparkSession, lake.indicators, lookback_days)
        table.upsert(daily_closes(batch, "quote_id"), bar_days(batch))

    return start_batch_stream(raw, process_batch, lake, "indicators", interval)


def daily_aggregates_table(spark: SparkSession, lake: Lake) -> DayTable:
    """Return the daily aggregates table, with running totals for the mean and each row's last batch ID."""
    column_types = {
        **dict.fromkeys(DATE_PARTS, "int"),
        "ticker": "string",
        **dict.fromkeys((*AGGREGATES, "sum_close"), "double"),
        **dict.fromkeys(("row_count", "closes", "batch_id"), "bigint"),
        "dt": "string",
    }
    return DayTable(
        spark, lake.path("daily_aggregates"), to_ddl(column_types), ["ticker"]
    )


def aggregate_daily(
    raw: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each ticker's daily aggregates.

    Duplicate rows are all counted, so a replay cannot be detected from its content. For idempotency,
    each aggregate stores the ID of the last merged batch and skips replays of it. The table and its
    checkpoint must therefore always be reset together.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quotes = normalize_quotes(batch.filter(HAS_KEY))
        new_partials = quotes.selectExpr(
            *_AGGREGATE_KEY,
            *(
                f"closing_price AS {name}"
                for name in ("sum_close", "max_close", "min_close")
            ),
            "volume AS sum_volume",
            "1L AS row_count",
            "bigint(closing_price IS NOT NULL) AS closes",
            f"{batch_id}L AS batch_id",
            "false AS done",
        )
        daily_counts = collect_per_day(quotes.groupBy("dt").count()).to_pydict()

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            existing_partials = existing_df.withColumn(
                "done", F.col("batch_id") == batch_id
            ).drop("avg_close")
            partials = union_batches([existing_partials, new_partials])
            n_rows = existing_df.count() + sum(daily_counts["count"])
            merged_df = aggregate_in_bounded_tasks(
                partials, n_rows, "ticker", _merge_partial_aggregates
            )
            return merged_df.drop("done").withColumn(
                "avg_close", F.try_divide("sum_close", "closes")
            )

        daily_aggregates_table(batch.sparkSession, lake).rewrite_days(
            daily_counts["dt"], merge_batch
        )

    return start_batch_stream(raw, process_batch, lake, "daily_aggregates", interval)


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates by ticker and date. Aggregates flagged ``done`` stay unchanged."""
    agg_exprs = (
        F.expr(
            f"if(any(done), {agg_func}({name}) FILTER (WHERE done), {agg_func}({name})) AS {name}"
        )
        for name, agg_func in _MERGE_FUNCTIONS.items()
    )
    return partials.groupBy(*_AGGREGATE_KEY).agg(
        *agg_exprs, F.expr("any(done) AS done")
    )


def alerts_table(spark: SparkSession, lake: Lake) -> DayTable:
    """Return the append-only alerts table."""
    schema = (
        "list_id bigint, ticker string, trade_date date, direction string, dt string"
    )
    return DayTable(spark, lake.path("alerts"), schema, ["list_id", "ticker"])


def alert_lists(
    deliveries: DataFrame,
    ticker_lists: DataFrame,
    lake: Lake,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit one alert per list, ticker, trade date and direction for large open-to-close moves.

    Later corrections do not retract alerts.
    """
    members = materialize(list_members(ticker_lists), "members")
    ratio = F.try_divide("close", "open")
    direction = F.when(ratio >= ALERT_UP_RATIO, "up").when(
        ratio <= ALERT_DOWN_RATIO, "down"
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        price_moves = (
            batch.filter(is_positive("open") & is_positive("close"))
            .select(
                "ticker",
                F.to_date("date").alias("trade_date"),
                direction.alias("direction"),
            )
            .dropna()
            .distinct()
            .withColumn("dt", day_label("trade_date"))
        )
        price_moves = materialize(price_moves, "moves")
        table = alerts_table(members.sparkSession, lake)
        table.append_new(
            join_members(members, price_moves), distinct_days(price_moves), _ALERT_KEY
        )

    return start_batch_stream(deliveries, process_batch, lake, "alerts", interval)
