"""Tests for reading, auditing and repairing stored daily files. Corrupt files are synthetic."""

import math
from datetime import date, datetime
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake.operators.inventory import (
    FILE_KEY,
    day_files,
    missing_days,
    reconcile_arrivals,
)
from quotelake.operators.notices import build_arrival_notices
from quotelake.plans import repair, restore, small_lakes
from quotelake.queries import files, steps
from quotelake.queries.common import DAILY_RETURN
from quotelake.runtime.scratch import materialize
from quotelake.sources.object_store import ObjectStore
from quotelake.sources.stored_files import read_file, schema_drift
from tests.builders import (
    raw_object_key,
    lake_objects,
    march_datetime,
    parquet_bytes,
    table,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows

TOKYO_TIMESTAMP_TYPE = pa.timestamp("ns", "Asia/Tokyo")
TIMESTAMP_NS = 1773187200123456999
NANOS_PARQUET = parquet_bytes(
    {"Date": pa.array([TIMESTAMP_NS, None, -1999], "timestamp[ns]"), "n": [1, 2, 3]}
)
MICROS_PARQUET = parquet_bytes({"Date": [march_datetime(3)]})
TZ_AWARE_PARQUET = parquet_bytes(
    pa.table(
        {
            "a": pa.array([1000], TOKYO_TIMESTAMP_TYPE),
            "b": pa.array([2000], "timestamp[ns]"),
        },
        metadata={"origin": "test"},
    )
)
CORRUPT_PAGES_PARQUET = NANOS_PARQUET[:4] + bytes(60) + NANOS_PARQUET[64:]

FILES_BY_KEY = {
    raw_object_key(2): NANOS_PARQUET,
    raw_object_key(3): MICROS_PARQUET,
    raw_object_key(4): TZ_AWARE_PARQUET,
    raw_object_key(5): CORRUPT_PAGES_PARQUET,
    raw_object_key(6): b"",
    raw_object_key(45): NANOS_PARQUET,
    "raw/../_old/dt=2026-03-02/quotes.parquet": TZ_AWARE_PARQUET,
    "raw/dt=2026-03-06/other.parquet": NANOS_PARQUET,
    "raw/dt=2026-03-06/": b"",
    f"backup/{raw_object_key(9)}": NANOS_PARQUET,
}
EXPECTED_COUNTS = {
    "scanned": 7,
    "matched": 7,
    "converted": 3,
    "skipped_no_ns": 1,
    "failed": 3,
}


def schema_drift_files():
    late_evening_utc = pa.array(
        [march_datetime(3, 23)], pa.timestamp("ns", "UTC")
    ).cast(TOKYO_TIMESTAMP_TYPE)
    columns_by_day = {
        2: {
            "Date": [march_datetime(2)] * 2,
            "ticker": ["A", None],
            "Close": [1, math.inf],
            "Volume": [5, 6],
        },
        3: {
            "Date": late_evening_utc,
            "Ticker": pa.array([" a"]).dictionary_encode(),
            "close": [2],
        },
        4: {
            "Trade-Date": ["2026-03-04", "soon"],
            "ticker": ["A", "A"],
            "closingPrice": ["1,5", "2.5"],
        },
        5: {
            "tradeDate": [date(2026, 3, 5)],
            "Date": [0],
            "ticker": ["A"],
            "Close": [None],
        },
        6: {
            "Date": [march_datetime(6)],
            "ticker": ["A"],
            "Close": [4.0],
            "dt": [date(2026, 3, 9)],
        },
        9: {
            "Date": [march_datetime(9)],
            "ticker": ["A"],
            "Close": [1.0],
            "closing_price": [1.0],
        },
        10: {
            "Date": [march_datetime(10)],
            "Close": [1.0],
            "Adj Close": [1.0],
            "adj_close": [1.0],
        },
        11: {"Date": pa.array([], "timestamp[ns]"), "ticker": [], "Close": []},
        13: {"Date": [march_datetime(13)], "Close": [1.0]},
    }
    readable_files = {
        raw_object_key(day): parquet_bytes(columns)
        for day, columns in columns_by_day.items()
    }
    return readable_files | {raw_object_key(12): b"a,b"}


@pytest.fixture
def stored(spark, tmp_path):
    store = ObjectStore(str(tmp_path))
    store.store(lake_objects(spark, north=FILES_BY_KEY))
    return store, spark.range(1).selectExpr("'north' AS bucket")


def read_file_contents(directory):
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def test_each_file_is_read_with_its_own_schema(spark, lake):
    quotes_df = small_lakes.scan_raw_history(
        lake_objects(spark, north=schema_drift_files()), lake
    )
    columns = [
        "day(key_dt)",
        "row_index",
        "day",
        "dt",
        "ticker",
        "closing_price",
        "volume",
    ]
    assert collect_sorted_tuples(quotes_df, *columns) == [
        (2, 0, 2, "2026-03-02", "A", 1, 5),
        (2, 1, 2, "2026-03-02", None, None, 6),
        (3, 0, 3, "2026-03-03", " a", 2, None),
        (4, 0, 4, "2026-03-04", "A", None, None),
        (4, 1, None, None, "A", 2.5, None),
        (5, 0, 5, "2026-03-05", "A", None, None),
        (6, 0, 6, "2026-03-09", "A", 4, None),
    ]
    quarantined_df = spark.read.parquet(lake.path("quarantine", "day_files"))
    assert collect_sorted_tuples(
        quarantined_df, "object_key", "split(problem, ':')[0]"
    ) == [
        (raw_object_key(9), "colliding column names"),
        (raw_object_key(10), "colliding column names"),
        (raw_object_key(12), "unreadable"),
        (raw_object_key(13), "missing columns"),
    ]


def test_schema_drift_counts_column_names_types_and_collisions(spark):
    objects_df = lake_objects(
        spark, north=schema_drift_files(), south={raw_object_key(45): NANOS_PARQUET}
    )
    drift = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(schema_drift(day_files(objects_df)))
    }
    assert drift["Date", "timestamp_ns"] == (
        "date",
        3,
        2,
        0,
        "2026-03-03",
        "2026-03-45",
    )
    assert drift["Adj Close", "float"] == (
        "adj_close",
        1,
        1,
        1,
        "2026-03-10",
        "2026-03-10",
    )
    assert drift["closing_price", "float"][3] == 0
    assert {("Ticker", "string"), ("tradeDate", "date"), ("Close", "other")} <= set(
        drift
    )


@pytest.mark.usefixtures("tiny_groups")
def test_each_bucket_is_refined_independently(spark, medium_tables):
    per_file_refine_sql = f"""
        WITH runs AS (
            SELECT bucket, object_key AS run, max(trade_date) AS last_day FROM scanned GROUP BY ALL
        )
        SELECT bucket, run[8:17] AS dt, ticker, trade_date, closing_price,
               lag(closing_price) OVER w AS prev_close, {DAILY_RETURN},
               avg(closing_price) OVER (w ROWS 6 PRECEDING) AS ma7_close
        FROM runs JOIN scanned USING (bucket)
        WHERE ticker IS NOT NULL AND trade_date BETWEEN last_day - 7 AND last_day
        WINDOW w AS (PARTITION BY bucket, run, ticker ORDER BY trade_date, object_key, row_index)
        QUALIFY object_key = run
    """
    scanned = duckdb.from_arrow(files.scan_raw_history(spark, medium_tables).toArrow())
    expected = pa.table(scanned.query("scanned", per_file_refine_sql))
    assert_same_rows(files.refine_stored_files(spark, medium_tables), expected)


@pytest.mark.parametrize(
    ("selection", "counts"),
    [
        (repair.Selection(), (7, 7, 3, 1, 3)),
        (
            repair.Selection(first_day=date(2026, 3, 3), last_day=date(2026, 3, 4)),
            (7, 3, 1, 1, 1),
        ),
        (repair.Selection(max_files=3), (7, 3, 2, 1, 0)),
        (repair.Selection(prefix="backup/"), (1, 1, 1, 0, 0)),
    ],
)
def test_audit_counts_selected_files_per_bucket(spark, selection, counts):
    report = repair.audit_raw_files(
        lake_objects(spark, north=FILES_BY_KEY, south={"x": b""}), selection
    )
    assert collect_sorted_tuples(report.by_bucket) == [
        ("north", *counts, "DRY-RUN"),
        ("south", 0, 0, 0, 0, 0, "DRY-RUN"),
    ]


@pytest.mark.usefixtures("tiny_groups")
def test_high_max_files_limit_is_exact_in_large_bucket(spark):
    keys = [f"raw/{i:04}/dt=2026-03-02/quotes.parquet" for i in range(1500)]
    objects_df = lake_objects(spark, north=dict.fromkeys(reversed(keys), b""))
    selected_df = repair.Selection(max_files=1200).matched(objects_df)
    assert collect_sorted_tuples(selected_df, "object_key") == [
        (key,) for key in keys[:1200]
    ]


def test_repair_defaults_to_dry_run_and_leaves_files_unchanged(stored, tmp_path):
    before = read_file_contents(tmp_path)
    assert (
        repair.repair_raw_files(*stored, backup_prefix="saved").totals
        == EXPECTED_COUNTS
    )
    assert read_file_contents(tmp_path) == before


def test_repair_backs_up_files_converts_exactly_and_is_idempotent(stored, tmp_path):
    before = read_file_contents(tmp_path / "north")
    report = repair.repair_raw_files(*stored, apply=True, backup_prefix="saved/")
    assert (report.totals, report.mode) == (EXPECTED_COUNTS, "APPLY")
    values_df = repair.repaired_values(stored[0], report.outcomes)
    assert collect_sorted_tuples(
        values_df.filter("object_key LIKE 'raw/dt=%'").drop("bucket")
    ) == [
        (raw_object_key(2), "Date", 0, TIMESTAMP_NS // 1000, False),
        (raw_object_key(2), "Date", 1, None, False),
        (raw_object_key(2), "Date", 2, -1, False),
        (raw_object_key(4), "a", 0, 1, True),
        (raw_object_key(4), "b", 0, 2, False),
    ]
    after = read_file_contents(tmp_path / "north")
    changed_paths = {path for path in before if before[path] != after[path]}
    backup_objects = stored[0].list_objects(stored[1], "saved").collect()
    backups = {
        key.removeprefix("saved/"): stored[0].read(bucket, key)
        for bucket, key in backup_objects
    }
    assert (
        len(changed_paths) == len(backups) == 3
        and backups.items() <= FILES_BY_KEY.items()
    )
    assert sorted(backups.values()) == sorted(before[path] for path in changed_paths)
    tz_aware_file = pq.ParquetFile(tmp_path / "north" / raw_object_key(4))
    assert tz_aware_file.schema_arrow.field("a").type == pa.timestamp(
        "us", "Asia/Tokyo"
    )
    assert tz_aware_file.schema_arrow.metadata == {b"origin": b"test"}
    assert tz_aware_file.metadata.row_group(0).column(0).compression == "SNAPPY"

    rerun_report = repair.repair_raw_files(*stored, apply=True, backup_prefix="saved")
    assert rerun_report.totals == EXPECTED_COUNTS | {"converted": 0, "skipped_no_ns": 4}
    assert read_file_contents(tmp_path / "north") == after


def test_task_retries_preserve_counts_and_backups(stored, tmp_path, monkeypatch):
    def materialize_with_simulated_retry(df, name):
        df.collect()
        return materialize(df, name)

    monkeypatch.setattr(repair, "materialize", materialize_with_simulated_retry)
    assert (
        repair.repair_raw_files(*stored, apply=True, backup_prefix="saved").totals
        == EXPECTED_COUNTS
    )
    assert (
        tmp_path / "north" / "saved" / raw_object_key(2)
    ).read_bytes() == NANOS_PARQUET


def test_file_is_unchanged_when_backup_fails(stored, tmp_path):
    (tmp_path / "north" / "saved").write_bytes(b"in the way")
    before = read_file_contents(tmp_path / "north" / "raw")
    report = repair.repair_raw_files(*stored, apply=True, backup_prefix="saved")
    # One key is not a valid path, so its backup is stored outside the blocked directory.
    assert report.totals == EXPECTED_COUNTS | {"converted": 1, "failed": 5}
    assert read_file_contents(tmp_path / "north" / "raw") == before


def test_repair_preserves_keys_that_are_not_valid_paths(spark, tmp_path):
    directories = ["x" * 300, "%2E", ".", "", "a.b", "y/" * 3000 + "y"]
    keys = [
        raw_object_key(2),
        *(
            raw_object_key(2).replace("raw/", f"raw/{directory}/")
            for directory in directories
        ),
    ]
    conflicting_objects = dict.fromkeys(
        ["raw", "raw/dt=2026-03-02", "raw/a.b", f"{raw_object_key(2)}/x.y"], b""
    )
    objects_df = lake_objects(
        spark,
        **{
            "north": dict.fromkeys(keys, NANOS_PARQUET) | conflicting_objects,
            "..": FILES_BY_KEY,
        },
    )
    objects_df.write.parquet(str(tmp_path / "lake_objects.parquet"))
    audit_df = files.audit_raw_files(spark, str(tmp_path)).filter(
        "status = 'converted'"
    )
    repaired_df = (
        files.repair_raw_files(spark, str(tmp_path)).select(*FILE_KEY).distinct()
    )
    assert collect_sorted_tuples(repaired_df) == collect_sorted_tuples(
        audit_df, *FILE_KEY
    )
    assert collect_sorted_tuples(repaired_df.filter("bucket = 'north'")) == [
        ("north", key) for key in sorted(keys)
    ]


def test_store_prevents_path_traversal_and_overwrites_existing_files_in_place(tmp_path):
    store = ObjectStore(str(tmp_path))
    existing_file = tmp_path / "north" / "v1.2" / "file"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_bytes(b"old")
    for key in ("../../outside", "v1.2/file"):
        store.write("north", key, b"new")
        assert store.read("north", key) == b"new"
    assert existing_file.read_bytes() == b"new"
    assert {path.rpartition("/")[0] for path in read_file_contents(tmp_path)} == {
        "north/%odd",
        "north/v1.2",
    }


def test_restore_rebuilds_lost_days_idempotently_and_preserves_valid_files(
    spark, tmp_path
):
    files_by_key = {
        raw_object_key(2): parquet_bytes(
            {" Ticker ": ["A", None], "ticker": ["B", "B"]}
        ),
        raw_object_key(4): b"",
        raw_object_key(5): parquet_bytes({"ticker": pa.array([], "int64")}),
        raw_object_key(7): CORRUPT_PAGES_PARQUET,
        raw_object_key(45): b"",
        f"old/{raw_object_key(9)}": parquet_bytes({"ticker": ["C"]}),
    }
    vendor_bars = [
        ("A", 3, 1),
        ("A", 3, math.nan),
        ("B", 4, 2),
        ("C", 4, 3),
        ("A", 5, 4),
        ("A", 9, 5),
    ]
    rows = [
        {
            "arrival_id": arrival_id,
            "ticker": ticker,
            "date": march_datetime(day, 9),
            "close": close,
        }
        for arrival_id, (ticker, day, close) in enumerate(vendor_bars)
    ]
    store = ObjectStore(str(tmp_path))
    objects_df = lake_objects(spark, north=files_by_key)
    store.store(objects_df)
    before = read_file_contents(tmp_path)
    restore_args = (
        store,
        objects_df.select("bucket").distinct(),
        table(spark, "vendor_bars", rows),
    )
    report = restore.restore_raw_files(*restore_args)
    assert (report.restored, report.without_data) == (2, 2)
    restored_df = restore.restored_bars(store, report.days)
    assert collect_sorted_tuples(
        restored_df, "object_key", "cause", "ticker", "date", "close"
    ) == [
        (raw_object_key(3), "missing", "A", march_datetime(3, 9), None),
        (raw_object_key(4), "unreadable", "B", march_datetime(4, 9), 2),
    ]
    after = read_file_contents(tmp_path)
    assert sorted(dict(after.items() - before.items())) == [
        f"north/{raw_object_key(day)}" for day in (3, 4)
    ]
    assert read_file(after[f"north/{raw_object_key(3)}"]).schema.field(
        "Date"
    ).type == pa.timestamp("us")
    assert (
        restore.restore_raw_files(*restore_args).restored == 0
        and read_file_contents(tmp_path) == after
    )


def test_audit_and_reconciliation_support_custom_prefix_and_file_name(spark):
    keys = [
        f"bars/dt=2026-03-0{day}/part-{i}.parquet" for i, day in enumerate((2, 2, 4))
    ]
    objects_df = lake_objects(spark, north=dict.fromkeys(keys, MICROS_PARQUET))
    layout = {"prefix": "bars", "file_name": "quotes.parquet|part-*"}
    statuses_df = reconcile_arrivals(
        objects_df, build_arrival_notices(objects_df), **layout
    )
    assert collect_sorted_tuples(statuses_df, "object_key", "status") == [
        (key, "ok") for key in keys
    ]
    assert collect_sorted_tuples(missing_days(objects_df, **layout)) == [
        ("north", date(2026, 3, 3), 0)
    ]
    assert (
        repair.audit_raw_files(objects_df, repair.Selection(**layout)).totals[
            "skipped_no_ns"
        ]
        == 3
    )


def test_invalid_repair_arguments_are_rejected(stored):
    for overlapping_prefix in ("raw", "/raw/saved"):
        with pytest.raises(ValueError, match="inside"):
            repair.repair_raw_files(
                *stored, apply=True, backup_prefix=overlapping_prefix
            )
    with pytest.raises(ValueError, match="after its end"):
        repair.Selection(first_day=date(2026, 3, 2), last_day=date(2026, 3, 1))


def test_nanosecond_conversion_on_read_matches_repair_output(spark, medium_tables):
    values_df = repair.converted_values(
        lake_objects(spark, north=FILES_BY_KEY).filter("object_key < 'raw/e'")
    )
    assert collect_sorted_tuples(
        values_df.filter("column_name = 'Date'"), "epoch_micros", "moment"
    ) == [
        (None, None),
        (-1, datetime(1969, 12, 31, 23, 59, 59, 999999)),
        (TIMESTAMP_NS // 1000, datetime(2026, 3, 11, 0, 0, 0, 123456)),
    ]
    converted_df = steps.nanos_to_micros(spark, medium_tables).drop("moment")
    assert_same_rows(converted_df, files.repair_raw_files(spark, medium_tables))


def test_string_dates_and_prices_are_parsed_only_in_supported_formats(spark, lake):
    date_cases = {
        " 2026-3-4 ": 4,
        "2026-03-05T23:00-09:00": 5,
        "2026-3-6 x": 6,
        "2026-3": 1,
        "2026": 1,
    }
    date_cases |= dict.fromkeys(
        ["2026-03-04x", "2026-3 4", "26-3-4", "+2026-3-4", "0000", "2026-2-30"]
    )
    price_cases = {
        " -1.5 ": -1.5,
        ".5e1": 5,
        "+2.": 2,
        "12d": None,
        "3f": None,
        "0x1p3": None,
    }
    cases = list(
        zip_longest(date_cases.items(), price_cases.items(), fillvalue=(None, None))
    )
    columns = {
        "Date": [day[0] for day, _ in cases],
        "Close": [price[0] for _, price in cases],
    }
    content = parquet_bytes(columns | {"ticker": ["A"] * len(cases)})
    quotes_df = small_lakes.scan_raw_history(
        lake_objects(spark, north={raw_object_key(4): content}), lake
    )
    assert collect_sorted_tuples(quotes_df, "row_index", "day", "closing_price") == [
        (row_index, day[1], price[1]) for row_index, (day, price) in enumerate(cases)
    ]


def test_repair_of_sample_files_matches_audit(spark, medium_tables):
    audit_df = files.audit_raw_files(spark, medium_tables).filter(
        "status = 'converted'"
    )
    changed_column_counts = {
        (row.bucket, row.object_key): row.changed_columns for row in audit_df.collect()
    }
    expected = []
    for row in pq.read_table(f"{medium_tables}/lake_objects.parquet").to_pylist():
        if (key := (row["bucket"], row["object_key"])) in changed_column_counts:
            original = read_file(row["content"])
            nanos_fields = [
                field
                for field in original.schema
                if str(field.type).startswith("timestamp[ns")
            ]
            assert len(nanos_fields) == changed_column_counts[key]
            expected += [
                (
                    *key,
                    field.name,
                    row_index,
                    nanos and nanos // 1000,
                    bool(field.type.tz),
                )
                for field in nanos_fields
                for row_index, nanos in enumerate(
                    original[field.name].cast("int64").to_pylist()
                )
            ]
    assert expected and collect_sorted_tuples(
        files.repair_raw_files(spark, medium_tables)
    ) == sorted(expected)
