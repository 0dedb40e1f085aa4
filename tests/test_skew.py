"""Test that skew-aware joins and windows match the standard ones and distribute skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators import skew
from quotelake.operators.components import connected_components
from quotelake.runtime.session import overrides
from tests.builders import collect_sorted_tuples
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_groups")


def make_skewed_df(spark, n_rows):
    """Build a DataFrame where half the rows have key 0 and the rest form small groups."""
    return spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, 0, 1 + id div 20) AS key",
        "xxhash64(id) AS position",
        "if(id % 7 = 0, NULL, id) AS value",
    )


def test_slicing_is_noop_without_skewed_keys(spark):
    df = make_skewed_df(spark, 30)
    assert skew.slice_skewed_groups(df, ["key"], ["position"]) is df


def test_skewed_key_is_split_into_balanced_slices(spark):
    sliced_df = skew.slice_skewed_groups(
        make_skewed_df(spark, 1600), ["key"], ["position"]
    )
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            sliced_df.filter("key = 0").groupBy(skew.SLICE).count()
        )
    ]
    assert sum(sizes) == 800 and max(sizes) < 150


@pytest.mark.parametrize("large", [400, 1600])
def test_repartition_splits_only_large_days_in_proportion_to_size(spark, large):
    df = spark.range(large + 60).selectExpr(
        "if(id < 60, string(id div 6), 'large') AS dt", "id div 2 AS ticker"
    )
    repartitioned_df = skew.repartition_by_day(
        df, dict(collect_sorted_tuples(df.groupBy("dt").count())), "ticker"
    )
    assert_same_rows(repartitioned_df.drop(skew.TASK), df)
    assignments = collect_sorted_tuples(
        repartitioned_df, "dt", "ticker", "spark_partition_id()"
    )
    assert len(set(assignments)) == len(assignments) / 2
    assert max(Counter(partition for _, _, partition in assignments).values()) <= 50
    small_day_partitions = {
        (day, partition) for day, _, partition in assignments if day != "large"
    }
    assert len(small_day_partitions) == 10


@pytest.mark.parametrize(("size", "slices"), [(600, 5), (50, 16), (50, 60)])
def test_lags_and_running_totals_are_correct_across_slice_boundaries(
    spark, size, slices
):
    df = make_skewed_df(spark, size)
    with overrides(spark, {"spark.sql.shuffle.partitions": slices}):
        sliced_df = skew.slice_skewed_groups(df, ["key"], ["position"])
    lagged_df = skew.with_lags(sliced_df, ["key"], ["position"], ["value"], 6)
    amount = F.zeroifnull("value")
    actual = skew.with_running_totals(
        lagged_df, ["key"], ["position"], {"total": amount}
    )
    window = Window.partitionBy("key").orderBy("position")
    lags = {
        f"value_{offset}": F.lag("value", offset).over(window) for offset in range(1, 7)
    }
    expected = df.withColumns({**lags, "total": F.sum(amount).over(window)})
    assert_same_rows(actual.drop(skew.SLICE), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, how):
    skewed_df = make_skewed_df(spark, 400).withColumn(
        "key", F.expr("if(key < 15, key, NULL)")
    )
    lookup_df = spark.range(20).selectExpr("id % 10 AS key", "id AS other")
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], ["position"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_salted_join_preserves_rows_when_skewed_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_CROWDED_KEYS", 2)
    skewed_df = spark.range(500).selectExpr("id % 5 AS key", "id")
    lookup_df = spark.range(5).toDF("key")
    assert_same_rows(skew.salted_join(skewed_df, lookup_df, ["key"], ["id"]), skewed_df)


def test_broadcast_if_small_is_noop_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert_same_rows(skew.broadcast_if_small(small_df), small_df)
    assert skew.broadcast_if_small(large_df) is large_df


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = [i * 37 % 101 for i in range(101)]
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 101)]
    expected += [(node, 200) for node in (*range(201, 260), 900)]
    assert (
        collect_sorted_tuples(connected_components(spark.createDataFrame(edges)))
        == expected
    )
