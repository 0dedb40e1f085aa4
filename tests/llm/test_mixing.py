"""Tests for source mixing: target sizes, sampling rates and output rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake.llm.mixing import mix_sources, plan_mix
from quotelake.operators import skew
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    column,
    collect_sorted_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 890, "a": 10, "b": 100, "é": 0, None: 200}
    rows = [
        (doc_id, source, "w " * size or None)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_rows = collect_sorted_rows(
        plan_mix(spark.createDataFrame(rows, SCHEMA), (1, 2, 3))
    )
    assert column(plan_rows, "source_size") == list(sizes.values())
    assert column(plan_rows, "target") == [290, 30, 300, 0, 580]
    assert column(plan_rows, "copies")[1:4] == [3, 3, 0]


@pytest.mark.usefixtures("tiny_groups")
def test_sampled_sizes_approximate_targets_regardless_of_join_strategy(
    spark, monkeypatch
):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "string(least(id % 5, 2)) AS source"
    )
    plan_kwargs = {"weights": {"0": 5, "1": 3, "2": 2}, "size": F.col("doc_id") % 7}
    plan_rows = collect_sorted_rows(plan_mix(docs, **plan_kwargs))
    for source, expected_copies in {"0": {2, 3}, "1": {1, 2}, "2": {0, 1}}.items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        assert set(column(source_rows, "copies")) == expected_copies
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert sampled_size == pytest.approx(source_rows[0]["target"], rel=0.06)
    assert collect_sorted_rows(plan_mix(docs, seed=1, **plan_kwargs)) != plan_rows
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    assert (
        collect_sorted_rows(plan_mix(docs.repartition(5), **plan_kwargs)) == plan_rows
    )


def test_trials_reduce_error_for_small_sources_without_size_bias(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "string(id % 200) AS source")
    size = F.pow(1.1, F.floor(F.col("doc_id") / 200)) * 20
    sampled_size = F.sum(F.col("size") * F.col("copies"))

    def max_relative_error(plan_df):
        errors_df = plan_df.groupBy("source").agg(
            F.abs(sampled_size / F.max("target") - 1).alias("miss")
        )
        return errors_df.agg(F.max("miss")).first()[0]

    plan_df = plan_mix(docs, [1], share=0.4, size=size)
    assert max_relative_error(plan_df) < 0.08
    assert max_relative_error(plan_mix(docs, [1], share=0.4, size=size, trials=1)) > 0.4
    rates_by_size = (
        plan_df.groupBy(F.floor(F.col("doc_id") / 2000)).agg(F.avg("copies")).collect()
    )
    assert [rate for _, rate in rates_by_size] == pytest.approx([0.4] * 4, abs=0.035)


def test_upsampling_preserves_all_columns(spark):
    long_text = "w " * 200_000
    rows = [
        (1, "a", long_text),
        (1, "a", long_text),
        (None, None, long_text),
        (3, "unweighted", long_text * 3),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "size", F.lit("mine")
    )
    mixed = mix_sources(docs, {"a": 2, None: 1})
    assert mixed.columns == docs.columns
    mixed = collect_sorted_rows(mixed)
    assert Counter(column(mixed, "doc_id")) == {1: 4, None: 2}
    assert {(row["size"], row["text"]) for row in mixed} == {("mine", long_text)}
    assert_conflicting_columns_preserved(mixed)


def test_empty_input_returns_no_rows_and_invalid_arguments_raise(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert not mix_sources(empty_df, (1, 2, 3)).collect()
    for weights in ((), {"a": -1}):
        with pytest.raises(ValueError):
            plan_mix(empty_df, weights)
    with pytest.raises(ValueError):
        plan_mix(empty_df, [1], trials=0)
