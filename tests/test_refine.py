"""Test the refine jobs, catalog table and reports against hand-calculated values."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotelake.errors import NoDataError, QuoteLakeError, SchemaError
from quotelake.operators.refine import union_refined
from quotelake.operators.skew import MAX_GROUP_ROWS_SETTING
from quotelake.plans import refine, reports
from quotelake.plans.maintenance import compact_raw_layer
from quotelake.runtime.session import overrides
from quotelake.schemas import REFINED_COLUMNS
from quotelake.sources import raw_layer
from quotelake.sources.lake import scratch_lake
from quotelake.sources.raw_layer import RawLayer
from quotelake.sources.refined_table import (
    read_refined,
    read_refined_files,
    register_refined_table,
)
from tests.builders import (
    march_datetime,
    parquet_bytes,
    raw_quotes,
    table,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows

DAY = "2026-03-11"

CLOSES = {
    "six sessions": {2: 10, 3: 11, 4: 12, 5: 13, 6: 14, 9: 15, 10: 16, 11: 17},
    "long gap": {3: 50, 11: 75},
    "null before": {9: 20, 10: None, 11: 22},
    "zero before": {10: 0, 11: 5},
    "on the bound": {4: 40, 11: 30},
    "absent": {10: 7},
    "null today": {10: 8, 11: None},
    "with future": {10: 32, 11: 34, 12: 99},
    None: {10: 1, 11: 2},
}

EXPECTED = {
    "six sessions": (16, 6.25, 14.5),
    "long gap": (None, None, 75),
    "null before": (None, None, 21),
    "zero before": (0, None, 2.5),
    "on the bound": (40, -25, 35),
    "null today": (8, None, 8),
    "with future": (32, 6.25, 33),
}


@pytest.fixture
def loaded(spark, lake):
    RawLayer(spark, lake.raw).import_quotes(raw_quotes(spark, CLOSES))
    return lake


def indicators(spark, lake):
    rows = reports.quotes_for_day(spark, lake, DAY).collect()
    return {
        row.ticker: (row.prev_close, row.daily_return_pct, row.ma7_close)
        for row in rows
    }


def test_refine_day_produces_expected_reports(spark, loaded):
    assert refine.refine_day(spark, loaded, f"{loaded.raw}/dt={DAY}") == DAY
    assert list(indicators(spark, loaded).items()) == sorted(EXPECTED.items())
    movers = [row.ticker for row in reports.top_movers(spark, loaded, DAY).collect()]
    assert movers == ["six sessions", "with future", "on the bound"]
    aggregates = reports.aggregates_for_day(spark, loaded, DAY).filter(
        "ticker = 'null today'"
    )
    assert collect_sorted_tuples(aggregates) == [
        (DAY, "null today", None, 100, None, None, 1)
    ]
    preview = reports.preview(spark, loaded, rows=10)
    assert (tuple(preview.columns), preview.count()) == (REFINED_COLUMNS, 10)


def test_rerun_with_longer_lookback_overwrites_partition(spark, loaded):
    for lookback_days in (7, 8):
        refine.refine_day(spark, loaded, f"{loaded.raw}/dt={DAY}", lookback_days)
    expected_changes = {"six sessions": (16, 6.25, 14), "long gap": (50, 50, 62.5)}
    assert indicators(spark, loaded) == EXPECTED | expected_changes
    assert read_refined(spark, loaded).count() == 14


def test_refine_range_matches_daily_runs_and_reports_empty_days(spark, loaded):
    report = refine.refine_range(spark, loaded, date(2026, 3, 8), date(2026, 3, 11), 14)
    assert report.days == ["2026-03-09", "2026-03-10", DAY]
    assert report.empty_days == {"2026-03-08": refine.NO_ROWS}
    daily_lake = scratch_lake(spark)
    for day in report.days:
        refine.refine_days(spark, daily_lake, [day], 14, raw_quotes(spark, CLOSES))
    assert_same_rows(read_refined(spark, loaded), read_refined(spark, daily_lake))


@pytest.mark.parametrize("max_group_rows", [1000, 20])
def test_dirty_rows_refine_identically_in_split_and_unsplit_partitions(
    spark, lake, max_group_rows
):
    # Synthetic rows: a skewed ticker, duplicates, null keys and measures, and wrong dt values.
    bar = {"ticker": "A", "date": march_datetime(11), "close": 4.0, "volume": 1.0}
    changes = [
        *(
            {"ticker": "crowded", "date": march_datetime(10 + i % 2), "close": i}
            for i in range(60)
        ),
        *({"ticker": f"T{i % 15}", "close": i} for i in range(30)),
        *({name: None} for name in bar),
        {"ticker": ""},
        {"close": float("nan")},
        {"close": 0.0},
        {"dt": ""},
        {"dt": "NaT", "date": None},
        *({"dt": DAY, "date": march_datetime(day)} for day in (2, 9)),
    ]
    rows = [{**bar, **change, "quote_id": i} for i, change in enumerate(changes)]
    raw_df = table(spark, "raw_quotes", rows + rows[-3:])
    with overrides(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows}):
        refine.refine_range(spark, lake, raw=raw_df)
    assert collect_sorted_tuples(read_refined(spark, lake)) == collect_sorted_tuples(
        union_refined(refine.refined_quotes(raw_df))
    )
    skewed_agg_df = reports.aggregates_for_day(spark, lake, DAY).filter(
        "ticker = 'crowded'"
    )
    assert collect_sorted_tuples(skewed_agg_df) == [(DAY, "crowded", 30, 30, 59, 1, 30)]
    files = list(Path(lake.refined, f"dt={DAY}", "dataset=daily_agg").glob("part-*"))
    assert (len(files) == 1) == (max_group_rows == 1000)


def test_empty_input_produces_empty_table(spark, lake):
    assert refine.refine_range(spark, lake, raw=raw_quotes(spark, {})).days == []
    assert read_refined(spark, lake).count() == 0


def write_day_file(lake, day, *bars):
    """Write an external producer's daily file of (timestamp, close) bars for ticker A."""
    times, closes = zip(*bars)
    path = Path(lake.raw, f"dt={day:%Y-%m-%d}", "quotes.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        parquet_bytes({"Date": times, "ticker": ["A"] * len(bars), "Close": closes})
    )
    return path


def test_single_day_cost_is_independent_of_history_length(
    spark, lake, tmp_path, monkeypatch
):
    scan_files = raw_layer.scan_files
    scanned_files = []
    costs = []

    def scan_files_spy(*args):
        scans = scan_files(*args)
        scanned_files.extend(file for scan in scans for file in scan.inputFiles())
        return scans

    monkeypatch.setattr(raw_layer, "scan_files", scan_files_spy)
    for n_days in (10, 250):
        case_lake = replace(
            lake, root=str(tmp_path / str(n_days)), table=f"{lake.table}_{n_days}"
        )
        for offset in range(n_days):
            write_day_file(
                case_lake,
                march_datetime(11) - timedelta(offset),
                (march_datetime(11) - timedelta(offset), 1.0),
            )
        refine.refine_days(spark, case_lake, [DAY])
        scanned_files.clear()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", case_lake.table)
        refine.refine_days(spark, case_lake, [DAY])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(case_lake.table)
        costs.append((len(scanned_files), len(job_ids)))
    assert costs[0] == costs[1] and costs[0][0] == 1 + 8


def test_finds_mispartitioned_history_and_only_reports_unrelated_corrupt_files(
    spark, lake
):
    write_day_file(lake, march_datetime(11), (march_datetime(11), 6.0))
    refine.refine_days(spark, lake, [DAY])
    write_day_file(lake, march_datetime(29), (march_datetime(10), 4.0))
    corrupt_files = [
        write_day_file(lake, march_datetime(day), (march_datetime(day), 1.0))
        for day in (1, 2)
    ]
    for path in (corrupt_files[0], corrupt_files[1].with_name("part-0.parquet")):
        path.write_text("made-up bytes that stop any job that needs them")
    assert list(refine.refine_days(spark, lake, [DAY]).unreadable) == [
        "2026-03-01",
        "2026-03-02",
    ]
    assert indicators(spark, lake) == {"A": (4, 50, 5)}
    with pytest.raises(SchemaError, match="backfill"):
        refine.refine_days(spark, lake, ["2026-03-01"])


@pytest.mark.parametrize("by_ticker", [False, True])
def test_refine_after_compaction_matches_full_rebuild(spark, lake, by_ticker):
    lake = replace(lake, by_ticker=by_ticker)
    wrong_dt_df = raw_quotes(spark, {"A": {6: 2}, "": {6: 3}}).withColumn(
        "dt", F.lit("2026-03-08")
    )
    RawLayer(spark, lake.raw).import_quotes(
        raw_quotes(spark, {"A": {5: 1}}).union(wrong_dt_df)
    )
    refine.refine_range(spark, lake)
    compact_raw_layer(spark, lake)
    assert refine.refine_range(spark, lake).empty_days == {"2026-03-08": refine.NO_ROWS}
    fresh_lake = replace(scratch_lake(spark), by_ticker=by_ticker)
    refine.refine_range(
        spark, fresh_lake, date(2026, 3, 5), raw=RawLayer(spark, lake.raw).read()
    )
    for read in (read_refined, read_refined_files):
        assert (
            collect_sorted_tuples(read(spark, lake))
            == collect_sorted_tuples(read(spark, fresh_lake))
            != []
        )
    partitions = [
        collect_sorted_tuples(spark.sql(f"SHOW PARTITIONS {target.table}"))
        for target in (lake, fresh_lake)
    ]
    assert partitions[0] == partitions[1]


@pytest.mark.parametrize("by_ticker", [False, True])
def test_rerun_removes_stale_ticker_from_partition(spark, lake, by_ticker):
    lake = replace(lake, database="market", by_ticker=by_ticker)
    raw_df = raw_quotes(spark, {"A": {10: 1, 11: 2}, "B/C": {10: 3, 11: 4}})
    refine.refine_range(spark, lake, raw=raw_df)
    refine.refine_days(spark, lake, [DAY], raw=raw_df.filter("ticker = 'A'"))
    quotes = spark.sql(
        f"SELECT day, ticker FROM market.{lake.table} WHERE dataset = 'quotes'"
    )
    assert collect_sorted_tuples(quotes) == [(10, "A"), (10, "B/C"), (11, "A")]
    assert Path(lake.refined, f"dt={DAY}", "ticker=A").exists() == by_ticker


def test_invalid_arguments_are_rejected(spark, lake):
    with pytest.raises(ValueError, match="lookback"):
        refine.refine_day(spark, lake, lake.raw, lookback_days=6)
    with pytest.raises(ValueError, match="lookback"):
        refine.refine_range(spark, lake, lookback_days=6)
    with pytest.raises(ValueError, match="after its end"):
        refine.refine_range(spark, lake, date(2026, 3, 2), date(2026, 3, 1))
    for change in ({"root": ""}, {"raw_prefix": "../raw"}):
        with pytest.raises(ValueError):
            replace(lake, **change)
    for outside_path in (f"{lake.raw}er/dt={DAY}", f"{lake.raw}/../other"):
        with pytest.raises(ValueError, match="outside"):
            refine.refine_day(spark, lake, outside_path)


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        ([{"ticker": "A"}], "has a date"),
        ([{"date": march_datetime(11)}], "has a ticker"),
        (
            [{"date": march_datetime(11)}, {"ticker": "A", "date": march_datetime(2)}],
            "within the lookback",
        ),
    ],
)
def test_empty_output_raises_in_refine_day_but_not_in_refine_range(
    spark, lake, rows, reason
):
    raw_df = table(spark, "raw_quotes", rows).withColumn("dt", F.lit(DAY))
    RawLayer(spark, lake.raw).import_quotes(raw_df)
    with pytest.raises(NoDataError, match=reason):
        refine.refine_day(spark, lake, f"{lake.raw}/dt={DAY}")
    assert reason in refine.refine_range(spark, lake).empty_days[DAY]


def test_missing_close_column_raises_schema_error(spark, lake):
    raw_quotes(spark, CLOSES).drop("close", "dt").write.parquet(f"{lake.raw}/dt={DAY}")
    with pytest.raises(SchemaError, match="closing_price"):
        refine.refine_day(spark, lake, f"{lake.raw}/dt={DAY}")


def test_schema_evolution_adds_missing_columns_to_existing_table(spark, lake):
    spark.sql(f"""
        CREATE TABLE {lake.table} (ticker string, dt string, dataset string) USING parquet
        PARTITIONED BY (dt, dataset) LOCATION '{lake.refined}'
    """)
    refine.refine_days(spark, lake, [DAY], raw=raw_quotes(spark, CLOSES))
    assert indicators(spark, lake) == EXPECTED


def test_register_rejects_table_with_different_location_or_partitioning(
    spark, lake, tmp_path
):
    register_refined_table(spark, lake)
    for other_lake in (
        replace(lake, root=str(tmp_path / "other")),
        replace(lake, by_ticker=True),
    ):
        with pytest.raises(QuoteLakeError, match="already exists"):
            register_refined_table(spark, other_lake)


def test_root_path_supports_spaces_quotes_and_percent_signs(spark, lake, tmp_path):
    lake = replace(lake, root=str(tmp_path / "desk's lake 100%25"))
    RawLayer(spark, lake.raw).import_quotes(raw_quotes(spark, CLOSES))
    for _ in range(2):
        refine.refine_day(spark, lake, f"{lake.raw}/dt={DAY}")
    assert indicators(spark, lake) == EXPECTED
