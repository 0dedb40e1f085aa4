"""Tests for retrying the ingest-to-report pipelines after a failure at each stage."""

from datetime import date

import pytest

from quotelake.plans import chains
from quotelake.sources import refined_table
from quotelake.sources.day_table import DayTable
from quotelake.sources.raw_layer import RawLayer
from tests.builders import (
    wide_frame_row,
    march_datetime,
    raw_quotes,
    ticker_lists,
    collect_sorted_tuples,
    vendor_frames,
)

A, B = "AAAA3.SA", "BBBB4.SA"

STAGES = pytest.mark.parametrize(
    ("owner", "stage"),
    [(DayTable, "_write"), (refined_table, "register_refined_table")],
    ids=["raw write", "catalog"],
)


@pytest.fixture
def run_after_a_stop(spark, lake, monkeypatch, owner, stage):
    RawLayer(spark, lake.raw).import_quotes(
        raw_quotes(spark, {A: {9: 8, 10: 1}, B: {9: 4, 10: 5}})
    )

    def simulate_crash(*_, **__):
        raise OSError("the machine stopped")

    def crash_and_retry(pipeline, frames, *date_range):
        args = ticker_lists(spark, [A, B]), frames, lake, *date_range
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(owner, stage, simulate_crash)
            pipeline(*args)
        return pipeline(*args)

    return crash_and_retry


def read_refined_returns(spark, lake):
    quotes = refined_table.read_refined(spark, lake).filter("dataset = 'quotes'")
    return collect_sorted_tuples(quotes, "ticker", "day", "daily_return_pct")


@STAGES
def test_daily_close_retry_refines_all_affected_days(spark, lake, run_after_a_stop):
    frames = vendor_frames(
        spark,
        wide_frame_row(march_datetime(10), {A: 10}),
        wide_frame_row(march_datetime(11), {B: 10}),
    )
    gainers = run_after_a_stop(chains.daily_close, frames)
    assert collect_sorted_tuples(gainers) == [("2026-03-11", B, 10, 5, 100)]
    assert read_refined_returns(spark, lake) == [(A, 10, 25), (B, 10, 25), (B, 11, 100)]


@STAGES
def test_backfill_retry_computes_returns_from_rebuilt_partitions(
    spark, lake, run_after_a_stop
):
    closes_by_day = {date(2026, 3, 10): 10, date(2026, 3, 11): 5}
    rows = [
        wide_frame_row(march_datetime(day.day), {A: close}, target_date=day)
        for day, close in closes_by_day.items()
    ]
    run_after_a_stop(
        chains.backfill_and_refine, vendor_frames(spark, *rows), *closes_by_day
    )
    assert read_refined_returns(spark, lake) == [(A, 10, 25), (A, 11, -50)]
