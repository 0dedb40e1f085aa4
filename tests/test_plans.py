"""Test the query plan properties that determine how the jobs scale."""

import re

import pytest

from quotelake.plans import refine, reports
from quotelake.queries.catalog import all_queries
from quotelake.runtime.session import overrides
from quotelake.sources import parquet
from quotelake.sources.raw_layer import RawLayer
from tests.builders import raw_quotes


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def shuffled_columns(plan):
    """Return the set of input column names for each shuffle in the plan."""
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("wide_to_long", 0),
        ("dedup_keep_last", 1),
        ("ma7_close", 1),
        ("trailing_returns", 2),
        ("ma7_crossovers", 2),
        ("max_drawdown", 2),
        ("return_streaks", 2),
        ("yearly_highs_lows", 2),
        ("bar_revision_history", 2),
    ],
)
def test_no_extra_shuffles_python_udfs_or_cross_joins(
    spark, small_tables, plan_of, name, expected
):
    # Use small input splits so the scan has many partitions, as it would on a real table.
    with overrides(spark, {"spark.sql.files.maxPartitionBytes": 64}):
        plan = plan_of(all_queries()[name](spark, small_tables))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_yearly_highs_lows_shuffles_only_keys_and_close(spark, small_tables, plan_of):
    plan = plan_of(all_queries()["yearly_highs_lows"](spark, small_tables))
    assert shuffled_columns(plan)[-1] == {"ticker", "trade_date", "close"}
    assert "REPARTITION_BY_NUM" in plan


def test_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, small_tables, plan_of
):
    plan = plan_of(all_queries()["top_movers_by_day"](spark, small_tables))
    assert "partial_max_by" in plan and "WindowGroupLimit" in plan
    assert (
        "struct<quote_id:bigint,date:timestamp_ntz,ticker:string,close:double>" in plan
    )


def test_single_day_refine_scans_only_lookback_partitions(
    spark, lake, plan_of, monkeypatch
):
    RawLayer(spark, lake.raw).import_quotes(
        raw_quotes(spark, {"A": {2: 1, 10: 2, 11: 3}})
    )
    published_dfs = []
    monkeypatch.setattr(refine, "publish_days", lambda df, *_: published_dfs.append(df))
    refine.refine_days(spark, lake, ["2026-03-11"])
    partitions = sorted(file.split("/")[-2] for file in published_dfs[0].inputFiles())
    assert partitions == ["dt=2026-03-10", "dt=2026-03-11"]
    assert "GreaterThanOrEqual(date,2026-03-04" in plan_of(published_dfs[0])


@pytest.fixture
def refine_plan(spark, lake, plan_of, monkeypatch):
    """Return the plan of the DataFrame that the refine job passes to the Parquet writer."""
    saved_dfs = []
    monkeypatch.setattr(parquet, "save_partitions", lambda df, *_: saved_dfs.append(df))
    refine.refine_range(spark, lake, raw=raw_quotes(spark, {"A": {10: 1, 11: 2}}))
    return plan_of(saved_dfs[0])


def test_refine_shuffles_quotes_twice_and_aggregates_once(refine_plan):
    shuffle_inputs = shuffled_columns(refine_plan)
    assert len(shuffle_inputs) == 3
    assert not any("avg_close" in columns for columns in shuffle_inputs)


def test_write_shuffle_excludes_returns_and_date_parts(refine_plan):
    (shuffle_input,) = (
        cols for cols in shuffled_columns(refine_plan) if "ma7_close" in cols
    )
    assert not shuffle_input & {"daily_return_pct", "year", "month", "day"}


def test_daily_report_prunes_to_one_partition(spark, lake, plan_of):
    refine.refine_range(spark, lake, raw=raw_quotes(spark, {"A": {10: 1, 11: 2}}))
    plan = plan_of(reports.top_movers(spark, lake, "2026-03-11"))
    assert re.search(r"PartitionFilters: .*= 2026-03-11\).*= quotes\)", plan)
    assert "TakeOrderedAndProject" in plan
