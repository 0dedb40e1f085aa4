"""Tests that streaming matches batch results across micro-batch splits, restarts and replays."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake.operators.notices import classify_records, route_arrivals
from quotelake.queries import streams
from quotelake.queries import arrivals as arrival_queries
from quotelake.sources.indicator_table import IndicatorTable
from quotelake.sources.raw_layer import RawLayer
from quotelake.sources.refined_table import read_refined
from quotelake.sources.tables import read_table, stream_table
from quotelake.streaming import arrivals, board, quotes
from tests.builders import (
    arrow_table,
    raw_object_key,
    march_datetime,
    notice_payload,
    raw_quotes,
    record,
    table,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, run_sql
from tests.stages import max_tasks_per_stage


class FileStreamSource:
    """A file-based streaming source where each added file becomes one micro-batch."""

    def __init__(self, spark, base_dir: Path, name: str):
        self.name = name
        self.folder = base_dir / f"{name}.parquet"
        self.files = 0
        self.folder.mkdir()
        self.stream = stream_table(spark, str(base_dir), name, files_per_batch=1)

    def deliver(self, rows: list[dict]) -> None:
        self.files += 1
        staging_path = self.folder / ".draft"
        pq.write_table(arrow_table(self.name, rows), staging_path)
        staging_path.rename(self.folder / f"{self.files}.parquet")


def delete_last_commit(lake) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after a batch's writes."""
    (commits_dir,) = Path(lake.root).glob("checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def run_in_micro_batches(spark, tmp_path, lake, tables_dir, name, start):
    rows = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    source = FileStreamSource(spark, tmp_path, name)
    source.deliver(rows[8::2])
    source.deliver(rows[9::2])
    start(source.stream, lake).awaitTermination()
    delete_last_commit(lake)
    source.deliver(rows[:8])
    start(source.stream, lake).awaitTermination()


def raw_layer(spark, lake):
    return RawLayer(spark, lake.raw)


def indicators_table(spark, lake):
    return IndicatorTable(spark, lake.indicators)


@pytest.mark.parametrize(
    ("name", "start", "open_table", "statement"),
    [
        ("vendor_bars", quotes.upsert_raw, raw_layer, streams.STREAM_UPSERT_RAW_SQL),
        (
            "raw_quotes",
            quotes.refine_quotes,
            indicators_table,
            streams.STREAM_REFINE_QUOTES_SQL,
        ),
        (
            "raw_quotes",
            quotes.aggregate_daily,
            quotes.daily_aggregates_table,
            streams.STREAM_DAILY_AGGREGATE_SQL,
        ),
        (
            "arrival_notices",
            arrivals.count_arrivals,
            arrivals.arrival_counts_table,
            arrival_queries.STREAM_ARRIVAL_COUNTS_SQL,
        ),
        (
            "arrival_notices",
            arrivals.group_bursts,
            arrivals.trigger_bursts_table,
            arrival_queries.STREAM_TRIGGER_BURSTS_SQL,
        ),
    ],
    ids=["raw layer", "indicators", "aggregates", "arrival counts", "bursts"],
)
def test_tables_match_batch_after_out_of_order_input_and_replay(
    spark, tmp_path, lake, awkward_tables, name, start, open_table, statement
):
    run_in_micro_batches(spark, tmp_path, lake, awkward_tables, name, start)
    expected = run_sql(statement, awkward_tables)
    assert_same_rows(
        open_table(spark, lake).read().select(expected.column_names), expected
    )


@pytest.mark.usefixtures("tiny_groups")
def test_aggregation_task_count_scales_with_new_and_stored_rows(spark, tmp_path, lake):
    source = FileStreamSource(spark, tmp_path, "raw_quotes")

    def run_and_assert_parallelism():
        query = quotes.aggregate_daily(source.stream, lake)
        query.awaitTermination()
        assert max_tasks_per_stage(spark, query.runId) >= 2000 / 40

    for close, tickers in ((1, [f"T{i}" for i in range(2000)]), (3, ["T0"] * 99)):
        source.deliver(
            [
                {"ticker": ticker, "date": march_datetime(2), "close": close}
                for ticker in tickers
            ]
        )
        run_and_assert_parallelism()
    delete_last_commit(lake)
    run_and_assert_parallelism()
    actual = collect_sorted_tuples(
        quotes.daily_aggregates_table(spark, lake).read(), "row_count", "avg_close"
    )
    assert actual == [*[(1, 1)] * 1999, (100, 2.98)]


def test_each_alert_is_logged_once(spark, tmp_path, lake, awkward_tables):
    def start_alerts(stream_df, target_lake):
        return quotes.alert_lists(
            stream_df, read_table(spark, awkward_tables, "ticker_lists"), target_lake
        )

    run_in_micro_batches(
        spark, tmp_path, lake, awkward_tables, "vendor_bars", start_alerts
    )
    expected = run_sql(streams.STREAM_LIST_ALERTS_SQL, awkward_tables)
    assert_same_rows(quotes.alerts_table(spark, lake).read().drop("dt"), expected)


def test_board_matches_batch_after_out_of_order_input_and_replay(
    spark, tmp_path, lake, awkward_tables
):
    run_in_micro_batches(
        spark, tmp_path, lake, awkward_tables, "vendor_bars", board.keep_board
    )
    expected = run_sql(streams.STREAM_LATEST_QUOTES_SQL, awkward_tables)
    assert_same_rows(board.read_board(spark, lake), expected)


def test_board_is_readable_while_stream_runs(spark, tmp_path, lake, monkeypatch):
    monkeypatch.setattr(board, "KEPT_SNAPSHOTS", 2)
    source = FileStreamSource(spark, tmp_path, "vendor_bars")
    query = board.keep_board(source.stream, lake, interval="100 milliseconds")
    try:
        snapshot_rows = []
        for day in (2, 3, 4):
            previous_snapshot_df = board.read_board(spark, lake)
            source.deliver(
                [
                    {
                        "arrival_id": day,
                        "ticker": "A",
                        "date": march_datetime(day),
                        "close": day,
                    }
                ]
            )
            query.processAllAvailable()
            snapshot_rows += collect_sorted_tuples(
                previous_snapshot_df, "closing_price", "prev_close"
            )
    finally:
        query.stop()
    assert snapshot_rows == [(2, None), (3, 2)]
    assert len(list(Path(lake.path("board")).iterdir())) == 2


def test_streaming_upsert_preserves_unmatched_existing_rows(spark, tmp_path, lake):
    layer = RawLayer(spark, lake.raw)
    layer.import_quotes(raw_quotes(spark, {"A": {2: 1}, "B": {2: 2}, None: {2: 3}}))
    source = FileStreamSource(spark, tmp_path, "vendor_bars")
    correction = {
        "arrival_id": -5,
        "ticker": "A",
        "date": march_datetime(2),
        "close": 9,
    }
    source.deliver([correction, {"arrival_id": 7}])
    quotes.upsert_raw(source.stream, lake).awaitTermination()
    assert collect_sorted_tuples(layer.read(), "ticker", "close", "quote_id") == [
        (None, 3, 2),
        ("A", 9, None),
        ("B", 2, 1),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(lake.path("quarantine", "deliveries")), "arrival_id"
    ) == [(7,)]


def test_repeated_notice_reprocesses_its_day(spark, tmp_path, lake, caplog):
    source = FileStreamSource(spark, tmp_path, "arrival_notices")
    records = (
        record(raw_object_key(3)),
        record(raw_object_key(2), "other"),
        record(raw_object_key(7)),
        None,
    )
    for notice_id, close in enumerate((11, 15)):
        RawLayer(spark, lake.raw).import_quotes(
            raw_quotes(spark, {"A": {2: 10, 3: close}})
        )
        source.deliver([{"notice_id": notice_id, "payload": notice_payload(*records)}])
        arrivals.refine_on_arrival(source.stream, lake, "lake").awaitTermination()
        assert collect_sorted_tuples(
            read_refined(spark, lake), "dataset", "day", "prev_close", "avg_close"
        ) == [
            ("daily_agg", 3, None, close),
            ("quotes", 3, 10, None),
        ]
    assert "2026-03-07 was announced" in caplog.text
    assert spark.read.parquet(lake.path("quarantine", "notices")).count() == 2


def test_classify_records_supports_streaming_input(spark, tmp_path):
    assert classify_records(
        FileStreamSource(spark, tmp_path, "arrival_notices").stream
    ).isStreaming


VALID_RECORD_JSON = json.dumps(record(raw_object_key(3), arrival_queries.MAIN_BUCKET))
PAYLOADS = {
    f'{{"Records":[{VALID_RECORD_JSON},{{"eventSource":"x","a":1,"a":2}}]}}': [
        "started",
        "skipped",
    ],
    f'{{"Records": 1, "Records": [{{"eventSource": 1, {VALID_RECORD_JSON[1:]}]}}': [
        "started"
    ],
    notice_payload(
        VALID_RECORD_JSON,
        [json.loads(VALID_RECORD_JSON)],
        record(7),
        record("_", bucket={}),
    ): ["failed"]
    * 4,
    f'{{"Records":[{VALID_RECORD_JSON}]}}, "x": 1': None,
    f'{{"Records":[{VALID_RECORD_JSON}]}}, "complete": true}} junk': None,
    f'{{"Records":[{VALID_RECORD_JSON}]}}, {{"seal": true}}] junk': None,
    f'{{"Records":[{VALID_RECORD_JSON}]}}, {{}}': None,
    json.dumps({"Records": f"[{VALID_RECORD_JSON}]"}): None,
}


def test_malformed_records_are_isolated_and_trailing_text_invalidates_payload(
    spark, tmp_path
):
    notice_rows = [
        {"notice_id": notice_id, "received_at": march_datetime(3), "payload": payload}
        for notice_id, payload in enumerate(PAYLOADS)
    ]
    rows_by_table = {
        "arrival_notices": notice_rows,
        "raw_quotes": [{"quote_id": 1, "ticker": "A", "date": march_datetime(3)}],
        "lake_objects": [],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")

    def run_query(query, *columns):
        return collect_sorted_tuples(query(spark, str(tmp_path)), *columns)

    assert run_query(
        arrival_queries.route_arrivals, "notice_id", "record_index", "outcome"
    ) == [
        (notice_id, *row)
        for notice_id, outcomes in enumerate(PAYLOADS.values())
        for row in (enumerate(outcomes) if outcomes else [(-1, "failed")])
    ]
    assert run_query(arrival_queries.refine_on_arrival, "dt") == [("2026-03-03",)]
    assert run_query(arrival_queries.reconcile_arrivals, "records") == [(2,)]
    assert run_query(arrival_queries.stream_arrival_counts, "triggers") == [(2,)]
    assert run_query(arrival_queries.stream_trigger_bursts, "records") == [(2,)]


def test_routing_applies_overrides_and_keeps_failed_records(spark):
    payloads = [
        notice_payload(record(raw_object_key(3)), {"eventSource": "aws:s3"}),
        "{",
    ]
    rows = [
        {"notice_id": notice_id, "payload": payload}
        for notice_id, payload in enumerate(payloads)
    ]
    routed_df = route_arrivals(
        table(spark, "arrival_notices", rows), " s3://main/ ", 14, "db", "t"
    )
    job_arg_columns = [
        "root_uri",
        "input_uri",
        "lookback_days",
        "catalog_database",
        "catalog_table",
    ]
    assert collect_sorted_tuples(
        routed_df.filter("outcome = 'started'"), *job_arg_columns
    ) == [("s3://main", f"s3://lake/{raw_object_key(3)}", 14, "db", "t")]
    assert collect_sorted_tuples(
        routed_df.filter("outcome = 'failed'"), "record_index", "record", "error"
    ) == [
        (-1, "{", "the payload is not a notification"),
        (1, '{"eventSource":"aws:s3"}', "the record lacks a bucket name or a key"),
    ]
