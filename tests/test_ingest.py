"""Tests for ticker list cleaning, wide-to-long reshaping, and daily and backfill ingestion."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake.errors import NoDataError
from quotelake.operators.dedup import deduplicate_by_key
from quotelake.operators.frames import wide_frame_to_lines, wide_to_long
from quotelake.operators.tickers import sanitize_tickers
from quotelake.operators.union import union_batches
from quotelake.plans import ingest
from quotelake.schemas import DATE_PARTS, MEASURES
from quotelake.sources.raw_layer import RawLayer
from tests.builders import (
    wide_frame_row,
    march_datetime,
    raw_quotes,
    table,
    ticker_lists,
    collect_sorted_tuples,
    vendor_frames,
)

A, B, C = "AAAA3.SA", "BBBB4.SA", "CCCC3.SA"


@pytest.fixture
def layer(spark, lake):
    layer = RawLayer(spark, lake.raw)
    layer.import_quotes(
        raw_quotes(spark, {A: {6: 1, 9: 2, 10: 3}, B: {6: 4, 9: 5, 10: 6}})
    )
    return layer


def read_closes(layer):
    return collect_sorted_tuples(layer.read(), "ticker", "day(date)", "close")


def test_sanitize_tickers_preserves_first_seen_order(spark):
    raw_tickers = [
        " aaaa3.sa ",
        B,
        A,
        "CCCC3",
        "DD?D3.SA",
        "AB.SA",
        "ABC.SA",
        "\teeee3.sa\n",
        "",
        None,
    ]
    assert collect_sorted_tuples(
        sanitize_tickers(ticker_lists(spark, raw_tickers)), "place", "ticker"
    ) == [
        (1, A),
        (2, B),
        (3, "ABC.SA"),
        (4, "EEEE3.SA"),
    ]


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        (
            [f"struct(1 AS Close) AS `{A}`", f"struct(double(NULL) AS Close) AS `{B}`"],
            [(A, 1), (B, None)],
        ),
        ([f"struct(1 AS `{A}`, double('NaN') AS `{B}`) AS Close"], [(A, 1), (B, None)]),
        (["1 AS Close", "2 AS `Adj Close`"], [(A, 1)]),
    ],
    ids=["ticker outside", "field outside", "flat"],
)
def test_wide_to_long_supports_all_column_layouts(spark, columns, expected):
    wide_df = spark.range(1).selectExpr("DATE '2026-03-11' AS Date", *columns)
    bars = wide_to_long(wide_frame_to_lines(wide_df, [A, B]))
    assert collect_sorted_tuples(bars, "ticker", "close", "date") == [
        (*bar, march_datetime(11)) for bar in expected
    ]


def test_deduplication_keeps_row_from_latest_batch(spark):
    first_batch = spark.range(1).selectExpr("'A' AS ticker", "1 AS close", "2 AS open")
    second_batch = spark.range(1).selectExpr("3 AS close", "'A' AS ticker")
    unioned_df = union_batches(
        [first_batch, second_batch, first_batch.limit(0)], "batch"
    )
    assert collect_sorted_tuples(
        deduplicate_by_key(unioned_df, ["ticker"], "batch"), "close", "open"
    ) == [(3, None)]


def test_stale_ticker_upsert_preserves_other_rows_in_partition(spark, lake, layer):
    frames = vendor_frames(
        spark,
        wide_frame_row(march_datetime(10), {A: 30, B: 60}),
        wide_frame_row(march_datetime(11), {A: 31, "UNLISTED3.SA": 1}),
        wide_frame_row(None, {A: 99}),
        wide_frame_row(None, {}, tickers=[C]),
    )
    for _ in range(2):
        report = ingest.ingest_latest(ticker_lists(spark, [A, B, C]), frames, lake)
        assert report == ingest.IngestReport(
            2, 2, ["2026-03-10", "2026-03-11"], download_gaps=1
        )
        assert read_closes(layer) == [
            *[(A, 6, 1), (A, 9, 2), (A, 10, 3), (A, 11, 31)],
            *[(B, 6, 4), (B, 9, 5), (B, 10, 60)],
        ]
    gaps = spark.read.parquet(lake.path("reports", "download_gaps"))
    assert set(collect_sorted_tuples(gaps, "ticker", "problem")) == {(C, "empty_batch")}


def test_extra_vendor_fields_follow_known_columns_and_persist_across_loads(spark, lake):
    tickers_df = ticker_lists(spark, [A, B])
    cells = [(A, "Stock Splits", 2.0), (A, "close", 3.0), (A, "Close", 4.0)]
    first_batch = vendor_frames(
        spark, wide_frame_row(march_datetime(11), {A: 4}, cells=cells)
    )
    ingest.ingest_latest(tickers_df, first_batch, lake)
    ingest.ingest_latest(
        tickers_df,
        vendor_frames(spark, wide_frame_row(march_datetime(11), {B: 5})),
        lake,
    )
    (file,) = Path(lake.raw).glob("dt=2026-03-11/part-*")
    stored_table = pq.ParquetFile(file).read()
    known_columns = ["date", "ticker", *MEASURES, *DATE_PARTS]
    assert stored_table.column_names == [
        *known_columns,
        "stock_splits",
        "vendor_close",
        "quote_id",
        "arrival_id",
    ]
    assert str(stored_table["date"].type) == "timestamp[us]"
    assert stored_table["stock_splits"].to_pylist() == [2, None]


def test_ingest_without_bars_raises_and_leaves_raw_layer_unchanged(spark, lake, layer):
    closes_before = read_closes(layer)
    frames = vendor_frames(
        spark, wide_frame_row(None, {A: 1}), wide_frame_row(march_datetime(11), {B: 1})
    )
    with pytest.raises(NoDataError):
        ingest.ingest_latest(ticker_lists(spark, [A]), frames, lake)
    assert read_closes(layer) == closes_before


def test_backfill_overwrites_partitions_and_reports_days_without_data(
    spark, lake, layer
):
    frames = vendor_frames(
        spark,
        wide_frame_row(march_datetime(6), {A: 10}, target_date=date(2026, 3, 6)),
        wide_frame_row(march_datetime(9), {A: 20}, target_date=date(2026, 3, 9)),
        wide_frame_row(march_datetime(9), {A: 21}, target_date=date(2026, 3, 9)),
        wide_frame_row(march_datetime(9), {A: 99}, target_date=date(2026, 3, 10)),
    )
    wednesday = date(2026, 3, 11)
    report = ingest.backfill_range(
        ticker_lists(spark, [A, B]), frames, lake, today=wednesday
    )
    assert (report.days, report.days_without_data) == (
        ["2026-03-09"],
        ["2026-03-10", "2026-03-11"],
    )
    assert read_closes(layer) == [
        (A, 6, 1),
        (A, 9, 21),
        (A, 10, 3),
        (B, 6, 4),
        (B, 10, 6),
    ]


def test_backfill_allows_empty_input_but_rejects_reversed_range(spark, lake):
    inputs = ticker_lists(spark, [A]), vendor_frames(spark), lake
    saturday = date(2026, 3, 7)
    sunday = date(2026, 3, 8)
    assert ingest.backfill_range(*inputs, saturday, sunday).days == []
    with pytest.raises(ValueError, match="after its end"):
        ingest.backfill_range(*inputs, sunday, saturday)


def test_write_raw_daily_quarantines_rows_with_null_keys(spark, lake, layer):
    null_key_row = {"arrival_id": 3, "ticker": A}
    rows = [
        {"arrival_id": i, "ticker": A, "date": march_datetime(9), "close": i}
        for i in (2, 1)
    ]
    assert (
        ingest.write_raw_daily(
            table(spark, "vendor_bars", [*rows, null_key_row, null_key_row]), lake
        )
        == 1
    )
    assert read_closes(layer) == [
        (A, 6, 1),
        (A, 9, 2),
        (A, 10, 3),
        (B, 6, 4),
        (B, 10, 6),
    ]


def test_rejected_requests_are_reported_with_reason(spark, lake):
    date_ranges = [
        ("11/03/2026", None),
        ("", "2026-02-30"),
        ("2026-03-12", ""),
        (None, None),
    ]
    rows = [
        {
            "request_id": i,
            "requested_at": march_datetime(11),
            "start_date": start,
            "end_date": end,
        }
        for i, (start, end) in enumerate(date_ranges)
    ]
    assert (
        ingest.report_rejected_requests(table(spark, "backfill_requests", rows), lake)
        == 3
    )
    report = spark.read.parquet(lake.path("reports", "rejected_requests"))
    assert collect_sorted_tuples(report, "request_id", "rejection") == [
        (0, "invalid_start"),
        (1, "invalid_end"),
        (2, "start_after_end"),
    ]


def test_ingest_quarantines_only_downloads_exceeding_field_limit(spark, lake):
    excess_cells = [(A, f"field {i}", 1.0) for i in range(ingest.MAX_OTHER_FIELDS + 1)]
    frames = vendor_frames(
        spark,
        wide_frame_row(march_datetime(10), {A: 1}),
        wide_frame_row(march_datetime(11), {A: 2}, cells=excess_cells),
        wide_frame_row(
            march_datetime(11), {B: 3}, cells=[(B, "Close", 3), (B, "Yield", 4)]
        ),
    )
    ingest.ingest_latest(ticker_lists(spark, [A, B]), frames, lake)
    loaded_df = RawLayer(spark, lake.raw).read()
    assert collect_sorted_tuples(loaded_df, "ticker", "close", "yield") == [
        (A, 1, None),
        (B, 3, 4),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(lake.path("quarantine", "downloads")), "batch_id"
    ) == [(1,)]
