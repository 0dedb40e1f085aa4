"""End-to-end CLI tests, from an empty data lake to a report."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from quotelake import cli
from quotelake.queries.ingest import DAILY_CLOSE_RUN_SQL
from tests.builders import (
    arrow_table,
    raw_object_key,
    wide_frame_row,
    march_datetime,
    notice_payload,
    record,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_daily_close_workflow_matches_reference_sql(
    spark, small_tables, lake, tmp_path, capsys
):
    source_args = ["--tables", small_tables]
    target_args = ["--root", lake.root, "--table", lake.table]
    cli.main(["import-raw", *source_args, "--root", lake.root])
    cli.main(["daily-close", *source_args, *target_args])
    expected = run_sql(DAILY_CLOSE_RUN_SQL, small_tables)
    assert expected["ticker"][0].as_py() in capsys.readouterr().out
    output_path = str(tmp_path / "movers")
    cli.main(
        [
            "report",
            "movers",
            *target_args,
            "--day",
            expected["dt"][0].as_py(),
            "--output",
            output_path,
        ]
    )
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_remaining_commands_run_against_shared_lake(lake, tmp_path, capsys):
    ticker = "AAAA3.SA"
    batch_metadata = {"batch_id": 1, "fetched_at": march_datetime(13)}
    inputs = {
        "ticker_lists": [{"pos": 1, "list_id": 1, "ticker": ticker}],
        "vendor_frames": [
            wide_frame_row(
                march_datetime(10),
                {ticker: 8},
                line_id=1,
                target_date=march_datetime(10).date(),
                **batch_metadata,
            ),
            wide_frame_row(
                march_datetime(11), {ticker: 9}, line_id=2, **batch_metadata
            ),
        ],
        "vendor_bars": [
            {"arrival_id": 1, "ticker": ticker, "date": march_datetime(11), "close": 10}
        ],
        "arrival_notices": [
            {"notice_id": 1, "payload": notice_payload(record(raw_object_key(11)))}
        ],
    }
    for name, rows in inputs.items():
        pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")
    load_args = ["--tables", str(tmp_path), "--root", lake.root]
    refined_args = ["--root", lake.root, "--table", lake.table]
    date_range_args = ["--start", "2026-03-10", "--end", "2026-03-10"]
    for command, expected in [
        (["ingest", *load_args], "days=['2026-03-11']"),
        (["backfill", *load_args, *date_range_args], "days=['2026-03-10']"),
        (["recover", *load_args, *refined_args, *date_range_args], "rows=1"),
        (["refine-day", *refined_args, "--input", lake.raw], "2026-03-11"),
        (["correct", *load_args], "updated"),
        (["compact", "--root", lake.root], "rows_after"),
        (["validate", "--root", lake.root], "check_name"),
        (["watch", *load_args, *refined_args, "--bucket", "lake"], "done"),
        (["report", "preview", *refined_args], "|25.0 "),
        (["stream", "alerts", *load_args], "done"),
        (["repair", "--store", str(tmp_path), "--buckets", "lake"], "DRY-RUN"),
    ]:
        cli.main(command)
        assert expected in capsys.readouterr().out, command


def test_query_runs_by_name(small_tables, capsys):
    cli.main(["query", "processing_day", "--tables", small_tables])
    assert "trade_date" in capsys.readouterr().out


def test_query_accepts_only_known_parameters(small_tables, capsys):
    query_args = ["query", "filter_day", "--tables", small_tables, "--set"]
    cli.main([*query_args, "day=2026-03-04"])
    assert "2026-03-04" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        cli.main([*query_args, "hour=4"])


def test_bootstrap_loads_and_reconciles_wide_downloads_with_custom_prefix(
    spark, lake, tmp_path
):
    a, b = "AAAA3.SA", "BBBB4.SA"
    ticker_rows = [
        {"pos": i, "list_id": 1, "ticker": ticker} for i, ticker in enumerate((a, b))
    ]
    pq.write_table(
        arrow_table("ticker_lists", ticker_rows), tmp_path / "ticker_lists.parquet"
    )
    options = [
        "--root",
        lake.root,
        "--table",
        lake.table,
        "--raw-prefix",
        "land ing/v1",
    ]
    for day, columns, extra_args in [
        (9, {("Close", a): [8], ("Close", b): [4]}, ["2026-03-09"]),
        (11, {"Close": [10]}, ["2026-03-11", a]),
        (12, {(a, "Close"): [5], (b, "Close"): [6]}, []),
    ]:
        path = tmp_path / f"download-{day}.parquet"
        pd.DataFrame(
            columns, pd.DatetimeIndex([march_datetime(day)], name="Date")
        ).to_parquet(path)
        options += ["--wide", str(path), *extra_args]
    for output_path in (str(tmp_path / "first"), str(tmp_path / "again")):
        cli.main(
            ["bootstrap", *options, "--tables", str(tmp_path), "--output", output_path]
        )
        format_key = "land ing/v1/dt=2026-03-{}/quotes.parquet".format
        ok_statuses = ("skipped_no_ns", "ok")
        assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
            ("2026-03-09", format_key("09"), 2, 4, *ok_statuses, None, None),
            ("2026-03-11", format_key("11"), 1, 2, *ok_statuses, a, 25),
            ("2026-03-12", format_key("12"), 2, 4, *ok_statuses, b, 50),
        ]
    assert Path(lake.root, format_key("12")).is_file()
    missing_days_df = spark.read.parquet(lake.path("reports", "missing_days"))
    assert set(collect_sorted_tuples(missing_days_df, "day(missing_day)")) == {(10,)}


def test_invalid_job_argument_exits_with_error_message(lake, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["refine-range", "--root", lake.root, "--lookback-days", "3"])
    assert "at least 7" in capsys.readouterr().err
