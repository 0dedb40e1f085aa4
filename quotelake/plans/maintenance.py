"""Maintain the raw layer and indicators: corrections, compaction and data quality checks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import QuoteLakeError
from quotelake.functions.dates import day_label
from quotelake.operators.dedup import HAS_KEY, deduplicate_bars, deduplicate_daily
from quotelake.operators.deliveries import compare_bars, latest_bar_versions
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS
from quotelake.operators.normalize import add_partition_columns, fill_missing_dt
from quotelake.operators.quality import validate_quotes, with_faults
from quotelake.operators.union import union_batches
from quotelake.runtime.scratch import materialize
from quotelake.sources.date_index import DateIndex
from quotelake.sources.day_table import bar_days, distinct_days
from quotelake.sources.indicator_table import IndicatorTable, daily_closes
from quotelake.sources.lake import Lake
from quotelake.sources.parquet import save_partitions
from quotelake.sources.raw_layer import RawLayer, with_write_order

log = logging.getLogger(__name__)

_LEDGER_COLUMNS = (
    "rows_before",
    "rejected",
    "superseded",
    "moved_out",
    "moved_in",
    "rows_after",
)
_ROW_COUNT_MISMATCH = (
    "rows_after <> rows_before - rejected - superseded - moved_out + moved_in"
)


def check_raw_layer(
    raw: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Run data quality checks for every day, log the failures and return all results."""
    checks = materialize(validate_quotes(raw, lookback_days), "checks")
    for name, failure_count in sorted(
        checks.filter("NOT passed").groupBy("check_name").count().collect()
    ):
        log.warning("the check %s failed on %d days", name, failure_count)
    return checks


def quarantine_bad_bars(raw: DataFrame, lake: Lake) -> DataFrame:
    """Split raw rows into ``verdict=sound`` and ``verdict=faulty``, and return the faulty.

    One pass without a shuffle writes both to a new folder under ``screened``, so every row lands
    in exactly one of them, unchanged.
    """
    validated = with_faults(raw).withColumn(
        "verdict", F.expr("if(faults IS NULL, 'sound', 'faulty')")
    )
    path = lake.run_path("screened")
    save_partitions(validated, path, ["verdict"])
    return (
        raw.sparkSession.read.schema(validated.schema)
        .parquet(path)
        .filter("verdict = 'faulty'")
    )


def merge_vendor_corrections(deliveries: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the latest vendor version of each bar, rewriting only the affected partitions.

    Old rows of a changed bar are deleted, even if stored in the wrong partition. The latest
    delivery takes precedence regardless of processing order. Returns the inserted and updated
    bars with their ``action``.
    """
    layer = RawLayer(deliveries.sparkSession, lake.raw)
    join_keys = ["ticker", "date"]
    layer.recover()
    delivered_days = bar_days(deliveries)
    raw = layer.read(DateIndex(layer).holding(delivered_days))
    bars = latest_bar_versions(deliveries).join(
        layer.held_arrivals(raw, delivered_days), join_keys, "left"
    )
    incoming = bars.filter("_held IS NULL OR _held <= arrival_id").drop("_held")
    stored = deduplicate_bars(with_write_order(raw), "write_order")
    compared = materialize(compare_bars(stored, incoming), "corrections")

    changes = compared.filter("action <> 'unchanged'")
    changed_days = distinct_days(changes)
    mispartitioned = raw.filter(F.col("dt") != day_label("date")).join(
        changes, join_keys, "left_semi"
    )
    layer.merge(changes.drop("action"), changed_days, distinct_days(mispartitioned))
    layer.confirm(compared.filter("action = 'unchanged'"), delivered_days)
    log.info("corrections changed %d days", len(changed_days))
    return changes


def refresh_stale_indicators(deliveries: DataFrame, table: IndicatorTable) -> DataFrame:
    """Upsert late and corrected closes and return the rows whose indicators were recomputed.

    A changed close affects its own day and the following ``lookback_days`` days.
    """
    join_keys = ["ticker", "trade_date"]
    table.recover()
    stored = table.read(bar_days(deliveries)).selectExpr(
        *join_keys, "closing_price AS stored_close", "version AS stored_version"
    )
    compared = daily_closes(deliveries, "arrival_id").join(stored, join_keys, "left")
    changed = compared.filter(
        "stored_version IS NULL OR NOT closing_price <=> stored_close"
    )
    next_version = F.expr("coalesce(stored_version + 1, 0)")
    changes = materialize(changed.withColumn("version", next_version), "closes")
    changed_days = distinct_days(changes)
    table.upsert(changes, changed_days)

    offset_expr = f"explode(sequence(0, {table.lookback_days})) AS later"
    stale_keys = changes.selectExpr(*join_keys, offset_expr).selectExpr(
        "ticker", "trade_date + later AS trade_date"
    )
    return table.read(table.days_reached(changed_days)).join(
        stale_keys, join_keys, "left_semi"
    )


def compact_raw_layer(spark: SparkSession, lake: Lake) -> DataFrame:
    """Deduplicate the raw layer by ticker and day, writing each row to its correct partition.

    The compacted layer is staged alongside the old one and replaces it only if the row counts
    reconcile. Rows without a key are quarantined. Returns the per-day reconciliation ledger.
    """
    layer = RawLayer(spark, lake.raw)
    with layer.replacement() as compacted:
        raw = fill_missing_dt(layer.read())
        deduplicated = deduplicate_daily(with_write_order(raw), "write_order")
        compacted.replace_days(
            add_partition_columns(deduplicated.drop("trade_date", "write_order"))
        )
        lake.quarantine("unkeyed_quotes", raw.filter(f"NOT ({HAS_KEY})"))
        ledger = materialize(
            _compaction_ledger(raw, deduplicated, compacted.read()), "ledger"
        )
        if mismatched_days := distinct_days(ledger.filter(_ROW_COUNT_MISMATCH)):
            raise QuoteLakeError(
                f"the compacted layer does not add up on {mismatched_days}"
            )
    return ledger


def _compaction_ledger(
    before: DataFrame, deduplicated: DataFrame, after: DataFrame
) -> DataFrame:
    """Compute per-day reconciliation counts. ``after`` is counted from the written files."""
    move_counts = deduplicated.groupBy(
        "dt", day_label("trade_date").alias("new_dt")
    ).count()
    moved_expr = "if(dt = new_dt, 0, count)"
    entries = [
        before.selectExpr(
            "dt",
            "1 AS rows_before",
            f"if({HAS_KEY}, 0, 1) AS rejected",
            f"if({HAS_KEY}, 1, 0) AS superseded",
        ),
        move_counts.selectExpr(
            "dt", "-count AS superseded", f"{moved_expr} AS moved_out"
        ),
        move_counts.selectExpr("new_dt AS dt", f"{moved_expr} AS moved_in"),
        after.selectExpr("dt", "1 AS rows_after"),
    ]
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in _LEDGER_COLUMNS)
    return union_batches(entries).groupBy("dt").agg(*totals)
