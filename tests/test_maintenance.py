"""Tests for raw layer corrections, compaction and data quality checks."""

from pathlib import Path

import pytest

from quotelake.errors import QuoteLakeError
from quotelake.operators.indicators import daily_indicators
from quotelake.plans import maintenance
from quotelake.runtime import storage
from quotelake.sources import indicator_table
from quotelake.sources.indicator_table import IndicatorTable, daily_closes
from quotelake.sources.raw_layer import RawLayer
from quotelake.sources.tables import read_table
from tests.builders import march_datetime, raw_quotes, table, collect_sorted_tuples
from tests.compare import assert_same_rows
from tests.stages import max_tasks_per_stage


def make_vendor_bars(spark, *bars):
    rows = [
        {
            "arrival_id": i,
            "ticker": ticker,
            "date": march_datetime(day),
            "close": close,
            "volume": 100,
        }
        for i, (ticker, day, close) in enumerate(bars)
    ]
    return table(spark, "vendor_bars", rows)


def data_files(path):
    return {file.parent.name: file.name for file in Path(path).glob("dt=*/part-*")}


@pytest.fixture
def messy(spark, lake):
    rows = [
        {
            "quote_id": 1,
            "ticker": "A",
            "date": march_datetime(2),
            "close": 1,
            "dt": "2026-03-02",
        },
        {
            "quote_id": 2,
            "ticker": "A",
            "date": march_datetime(2, 9),
            "close": 2,
            "dt": "2026-03-08",
        },
        {"quote_id": 3, "ticker": "A", "close": 3},
    ]
    layer = RawLayer(spark, lake.raw)
    layer.import_quotes(table(spark, "raw_quotes", rows))
    return layer


def test_corrections_rewrite_only_changed_partitions(spark, lake):
    RawLayer(spark, lake.raw).import_quotes(
        raw_quotes(spark, {"A": {2: 1, 3: 2}, "B": {3: 3}})
    )
    files_before = data_files(lake.raw)
    corrections = make_vendor_bars(
        spark, ("A", 2, 1), ("A", 3, 9), ("A", 3, None), ("A", 4, 4)
    )
    changes = maintenance.merge_vendor_corrections(corrections, lake)
    assert collect_sorted_tuples(changes, "day", "action") == [
        (3, "updated"),
        (4, "inserted"),
    ]
    files_after = data_files(lake.raw)
    assert [day for day in files_before if files_before[day] == files_after[day]] == [
        "dt=2026-03-02"
    ]
    for replayed_df in (corrections, corrections.filter("close = 9")):
        assert maintenance.merge_vendor_corrections(replayed_df, lake).isEmpty()
    assert data_files(lake.raw) == files_after


def test_correction_replaces_bars_stored_in_wrong_partitions(spark, lake):
    rows = [
        {
            "quote_id": i,
            "ticker": ticker,
            "date": march_datetime(6),
            "close": 1,
            "dt": f"2026-03-{day}",
        }
        for i, (ticker, day) in enumerate([("A", 15), ("A", 22), ("B", 22)])
    ]
    layer = RawLayer(spark, lake.raw)
    layer.import_quotes(table(spark, "raw_quotes", rows))
    changes = maintenance.merge_vendor_corrections(
        make_vendor_bars(spark, ("A", 6, 2)), lake
    )
    assert collect_sorted_tuples(changes, "action") == [("updated",)]
    assert collect_sorted_tuples(layer.read(), "ticker", "day(dt)", "close") == [
        ("A", 6, 2),
        ("B", 22, 1),
    ]


@pytest.mark.parametrize("order", [(0, 2, 1), (1, 2, 0)])
def test_merge_keeps_latest_arrival_even_when_values_are_unchanged(spark, lake, order):
    corrections = make_vendor_bars(spark, ("A", 2, 10), ("A", 2, 11), ("A", 2, 10))
    for arrival_id in order:
        maintenance.merge_vendor_corrections(
            corrections.filter(f"arrival_id = {arrival_id}"), lake
        )
    assert collect_sorted_tuples(RawLayer(spark, lake.raw).read(), "close") == [(10,)]


def test_late_close_refreshes_only_affected_ticker_and_partitions(
    spark, lake, monkeypatch
):
    closes = {"A": {2: 1, 3: 2, 5: 3}, "B": dict.fromkeys(range(2, 12), 1)}
    indicators = IndicatorTable(spark, lake.indicators)
    recomputed_tickers = []
    indicators.rebuild(daily_closes(raw_quotes(spark, closes), "quote_id"))

    def spy_daily_indicators(df, lookback):
        recomputed_tickers.extend(collect_sorted_tuples(df, "ticker"))
        return daily_indicators(df, lookback)

    monkeypatch.setattr(indicator_table, "daily_indicators", spy_daily_indicators)
    files_before = data_files(lake.indicators)
    maintenance.refresh_stale_indicators(
        make_vendor_bars(spark, ("A", 3, 9)), indicators
    )
    assert recomputed_tickers == [("A",)] * 3
    rewritten_files = data_files(lake.indicators).items() - files_before.items()
    assert sorted(dict(rewritten_files)) == ["dt=2026-03-03", "dt=2026-03-05"]


def test_incremental_refresh_matches_full_rebuild(spark, lake):
    original_closes = {day: float(day) for day in (2, 3, 9, 10, 11, 20)}

    def build_indicator_table(name, closes):
        indicators = IndicatorTable(spark, lake.path(name))
        indicators.rebuild(
            daily_closes(
                raw_quotes(spark, {"A": closes, "B": original_closes}), "quote_id"
            )
        )
        return indicators

    actual = build_indicator_table("kept", original_closes)
    corrections = make_vendor_bars(spark, ("A", 3, 30), ("B", 9, 9))
    refreshed_df = maintenance.refresh_stale_indicators(corrections, actual)
    assert collect_sorted_tuples(refreshed_df, "ticker", "day(trade_date)") == [
        ("A", 3),
        ("A", 9),
        ("A", 10),
    ]
    expected = build_indicator_table("expected", original_closes | {3: 30})
    assert_same_rows(actual.read().drop("version"), expected.read().drop("version"))
    assert maintenance.refresh_stale_indicators(corrections, actual).isEmpty()


def test_compaction_moves_rows_to_correct_partitions_and_backs_up_removed_rows(
    spark, lake, messy
):
    assert collect_sorted_tuples(maintenance.compact_raw_layer(spark, lake)) == [
        ("2026-03-02", 1, 0, 1, 0, 1, 1),
        ("2026-03-08", 1, 0, 0, 1, 0, 0),
        ("NaT", 1, 1, 0, 0, 0, 0),
    ]
    assert list(data_files(lake.raw)) == ["dt=2026-03-02"]
    assert collect_sorted_tuples(messy.read(), "quote_id", "close", "day") == [
        (2, 2, 2)
    ]
    quarantined_df = spark.read.parquet(lake.path("quarantine", "unkeyed_quotes"))
    assert collect_sorted_tuples(quarantined_df, "quote_id") == [(3,)]
    (backup,) = Path(lake.root).glob("raw_versions/*/before")
    assert len(data_files(backup)) == 3


def test_compaction_keeps_original_layer_on_row_count_mismatch(
    spark, lake, messy, monkeypatch
):
    files_before = data_files(messy.path)
    monkeypatch.setattr(RawLayer, "replace_days", lambda *_: None)
    with pytest.raises(QuoteLakeError, match="does not add up"):
        maintenance.compact_raw_layer(spark, lake)
    assert data_files(messy.path) == files_before


def test_next_job_completes_compaction_interrupted_between_renames(
    spark, lake, messy, monkeypatch
):
    original_rename = storage.rename

    def fail_on_final_rename(session, source, target):
        if target == lake.raw:
            raise OSError("the machine stopped")
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "rename", fail_on_final_rename)
        maintenance.compact_raw_layer(spark, lake)
    maintenance.merge_vendor_corrections(make_vendor_bars(spark, ("B", 2, 5)), lake)
    assert collect_sorted_tuples(messy.read(), "ticker", "close") == [
        ("A", 2),
        ("B", 5),
    ]


def test_quarantine_routes_each_row_to_exactly_one_output(spark, lake, awkward_tables):
    raw_df = read_table(spark, awkward_tables, "raw_quotes")
    invalid_df = maintenance.quarantine_bad_bars(raw_df, lake).select(raw_df.columns)
    valid_df = spark.read.parquet(lake.path("screened", "*", "verdict=sound")).select(
        raw_df.columns
    )
    assert valid_df.count() + invalid_df.count() == raw_df.count()
    assert raw_df.exceptAll(valid_df.union(invalid_df)).isEmpty()


@pytest.mark.usefixtures("tiny_groups")
def test_validation_task_count_scales_with_row_count(spark):
    bars = [(f"T{i}", day) for i in range(1000) for day in (2, 3)] + [
        ("T0", 2),
        (None, 3),
    ] * 100
    rows = [{"ticker": ticker, "date": march_datetime(day)} for ticker, day in bars]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "raw-checks")
    try:
        checks = maintenance.check_raw_layer(table(spark, "raw_quotes", rows))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max_tasks_per_stage(spark, "raw-checks") >= len(rows) / 40
    checks_by_day = checks.groupBy("dt").pivot("check_name").sum("observed")
    assert collect_sorted_tuples(
        checks_by_day, "dt", "dated_rows", "tickers", "lookback_rows", "repeated_keys"
    ) == [
        ("2026-03-02", 1100, 1000, 1100, 1),
        ("2026-03-03", 1100, 1000, 2100, 0),
    ]
