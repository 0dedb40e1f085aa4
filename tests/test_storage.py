"""Test day-partitioned tables, the raw layer and scratch space, including crash recovery."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake.errors import QuoteLakeError, SchemaError
from quotelake.operators.normalize import add_partition_columns
from quotelake.runtime import scratch, storage
from quotelake.runtime.session import overrides
from quotelake.sources.day_table import DayTable
from quotelake.sources.raw_layer import RawLayer
from tests.builders import (
    march_datetime,
    parquet_bytes,
    raw_quotes,
    collect_sorted_tuples,
)

SCHEMA = "id bigint, dt string"


@pytest.fixture
def days(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "table"), SCHEMA, ["id"])
    table.replace_days(
        spark.createDataFrame([(1, "2026-03-02"), (2, "2026-03-03")], SCHEMA)
    )
    return table


def test_missing_partitions_and_tables_read_as_empty(spark, days, tmp_path):
    assert collect_sorted_tuples(days.read(["2026-03-03", "2026-03-04"])) == [
        (2, "2026-03-03")
    ]
    assert collect_sorted_tuples(days.read([])) == []
    assert (
        collect_sorted_tuples(
            DayTable(spark, str(tmp_path / "none"), SCHEMA, []).read()
        )
        == []
    )


def test_rewrite_changes_only_target_partitions_and_clears_journal(days):
    untouched_files = sorted(Path(days.path, "dt=2026-03-03").iterdir())
    days.rewrite_days(["2026-03-02"], lambda df: df.selectExpr("id + 10 AS id", "dt"))
    assert collect_sorted_tuples(days.read()) == [(2, "2026-03-03"), (11, "2026-03-02")]
    assert sorted(Path(days.path, "dt=2026-03-03").iterdir()) == untouched_files
    assert not list(Path(days.path, "_journal").iterdir())


def test_partition_lost_during_overwrite_is_recovered_exactly_once(
    days, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        Path(days.path, "dt=2026-03-02").rename(tmp_path / "lost")
        raise OSError("the machine stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DayTable, "_write", simulate_crash)
        days.rewrite_days(
            ["2026-03-02"], lambda df: df.selectExpr("id + 10 AS id", "dt")
        )
    for expected in (12, 13):
        days.rewrite_days(
            ["2026-03-02"], lambda df: df.selectExpr("id + 1 AS id", "dt")
        )
        assert collect_sorted_tuples(days.read(), "id") == [(2,), (expected,)]


def test_append_ignores_uncommitted_files_from_crashed_append(spark, days):
    stale_task_dir = Path(
        days.path, "_temporary/0/task_202603020000_0001_m_000000/dt=2026-03-02"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [3]}), stale_task_dir / "part-00000-crashed.parquet")
    df = spark.createDataFrame([(1, "2026-03-02"), (3, "2026-03-02")], SCHEMA)
    days.append_new(df, ["2026-03-02"], ["id"])
    assert collect_sorted_tuples(days.read(), "id") == [(1,), (2,), (3,)]


def write_day_file(lake, day, columns):
    path = Path(lake.raw, f"dt=2026-03-{day:02}", "quotes.parquet")
    path.parent.mkdir(parents=True)
    path.write_bytes(parquet_bytes(columns))


def test_reads_external_files_with_different_column_names_and_types(spark, lake):
    write_day_file(
        lake,
        2,
        {"Date": [march_datetime(2)], "ticker": ["A"], "Close": [1.0], "Volume": [5]},
    )
    write_day_file(
        lake,
        3,
        {"Date": [march_datetime(3)], "ticker": ["A"], "Close": [2.0], "Volume": [6.5]},
    )
    write_day_file(
        lake,
        4,
        {
            "tradeDate": ["2026-03-04"],
            "Ticker": ["A"],
            "closingPrice": ["3"],
            "dt": ["x"],
        },
    )
    assert collect_sorted_tuples(
        RawLayer(spark, lake.raw).read(), "dt", "date", "close", "volume", "day"
    ) == [
        ("2026-03-02", march_datetime(2), 1, 5, 2),
        ("2026-03-03", march_datetime(3), 2, 6.5, 3),
        ("2026-03-04", march_datetime(4), 3, None, 4),
    ]


def test_merge_preserves_extra_columns_from_external_files(spark, lake):
    layer = RawLayer(spark, lake.raw)
    for day, dividend in ((2, 0), (3, 0.5)):
        columns = {
            "Date": [march_datetime(day)],
            "ticker": ["A"],
            "Close": [1],
            "Div/Share": [dividend],
        }
        write_day_file(lake, day, columns)
        bars = add_partition_columns(raw_quotes(spark, {"B": {day: 2}}))
        layer.merge(bars, [f"2026-03-0{day}"])
    assert collect_sorted_tuples(layer.read(), "ticker", "day", "`div/_share`") == [
        ("A", 2, 0),
        ("A", 3, 0.5),
        ("B", 2, None),
        ("B", 3, None),
    ]


def test_merge_preserves_rows_from_all_files_or_fails_without_changes(spark, lake):
    write_day_file(
        lake, 2, {"Date": [march_datetime(2)], "ticker": ["A"], "Close": [1]}
    )
    layer = RawLayer(spark, lake.raw)
    partition_dir = Path(lake.raw, "dt=2026-03-02")
    for name, ticker in (("quotes-2.parquet", "B"), ("late [1] 100%25 é#?", "C")):
        columns = {"date": [march_datetime(2)], "Ticker": [ticker], "close": [2.0]}
        (partition_dir / name).write_bytes(parquet_bytes(columns))
    bars = add_partition_columns(raw_quotes(spark, {"D": {2: 4}}))
    layer.merge(bars, ["2026-03-02"])
    assert collect_sorted_tuples(layer.read(), "ticker") == [
        ("A",),
        ("B",),
        ("C",),
        ("D",),
    ]
    for content in (b"", b"made-up notes"):
        (partition_dir / "notes.txt").write_bytes(content)
        files_before = set(partition_dir.iterdir())
        with pytest.raises(SchemaError, match="notes.txt"):
            layer.merge(bars, ["2026-03-02"])
        assert set(partition_dir.iterdir()) == files_before


def test_nanosecond_timestamp_error_suggests_repair(spark, lake):
    write_day_file(
        lake, 2, {"Date": pa.array([1], "timestamp[ns]"), "ticker": ["A"], "Close": [1]}
    )
    with pytest.raises(SchemaError, match="repair"):
        RawLayer(spark, lake.raw).read()


def test_corrupt_file_error_suggests_backfill(spark, lake):
    write_day_file(lake, 2, {"ticker": ["A"]})
    Path(lake.raw, "dt=2026-03-02", "quotes.parquet").write_text(
        "made-up bytes, not Parquet"
    )
    with pytest.raises(SchemaError, match="backfill"):
        RawLayer(spark, lake.raw).read()


def test_large_partition_is_split_into_globally_sorted_files(spark, lake):
    bars = spark.range(4000).selectExpr(
        "string(pmod(hash(id), 50)) AS ticker",
        "timestampadd(SECOND, pmod(xxhash64(id), 9999), TIMESTAMP_NTZ '2026-03-02') AS date",
        "'2026-03-02' AS dt",
    )
    RawLayer(spark, lake.raw).replace_days(bars, across_files=True)
    files = sorted(Path(lake.raw).glob("dt=2026-03-02/part-*"))
    stored = pa.concat_tables(
        pq.ParquetFile(file).read(["ticker", "date"]) for file in files
    )
    assert len(files) > 1 and stored.num_rows == 4000
    assert stored == stored.sort_by([("ticker", "ascending"), ("date", "ascending")])


def test_write_requires_dt_partition_column(spark, lake):
    with pytest.raises(SchemaError, match="dt"):
        RawLayer(spark, lake.raw).replace_days(spark.range(1))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.scratch_scope(spark):
        assert scratch.materialize(spark.range(3), "short-lived").count() == 3
        assert list(checkpoint_dir.rglob("short-lived-*"))
    assert not list(checkpoint_dir.rglob("short-lived-*"))


def test_scratch_path_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.quotelake.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(QuoteLakeError, match="share"):
        scratch.scratch_path(spark, "anything")


def test_managed_folder_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(QuoteLakeError):
        storage.ManagedFolder(spark, str(tmp_path))


def test_jobs_leave_session_config_unchanged(spark, days):
    with overrides(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "7m"}
    ):
        conf_before = spark.conf.getAll
        days.rewrite_days(["2026-03-02"], lambda df: df)
        assert spark.conf.getAll == conf_before
