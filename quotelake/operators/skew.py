"""Skew-resistant joins and window functions, for when one key holds most of the rows.

Aggregations tolerate skew because Spark partially aggregates before the shuffle. A window or join
sends all rows of a key to one task. This module detects skewed keys by row count and spreads them
across tasks: by salting for joins, and by range partitioning their rows into slices for windows.

High-cardinality aggregations have a different problem: their hash tables are many times larger than
the compressed bytes Spark uses to size tasks. Their tasks are sized by row count instead.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions import ColumnOrName
from quotelake.runtime.scratch import materialize
from quotelake.runtime.tasks import arrow_schema

MAX_GROUP_ROWS_SETTING = "spark.quotelake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Caps the broadcast size. A key outside the 10,000 most frequent holds less than 1/10,000 of the
# rows, so it can be treated as non-skewed without causing a straggler task.
MAX_CROWDED_KEYS = 10_000

MAX_BROADCAST_ROWS = 100_000

SLICE = "_slice"
TASK = "_task"


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a narrow DataFrame of up to ``MAX_BROADCAST_ROWS``; return larger ones as is."""
    head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered skewed."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], weight: int = 1
) -> DataFrame | None:
    """Return the skewed keys and the splits (``_parts``) each needs, or None if there is no skew.

    ``weight`` is the fan-out: the number of output rows per input row.
    """
    spark = rows.sparkSession
    max_rows = max_group_rows(spark)
    n_splits = F.expr(
        f"int(least(count(*), ceil(count(*) * {weight} / {max_rows}))) AS _parts"
    )
    skewed_keys = rows.groupBy(*keys).agg(n_splits).filter("_parts > 1")
    top_keys = skewed_keys.orderBy(F.desc("_parts")).limit(MAX_CROWDED_KEYS).toArrow()
    if not top_keys.num_rows:
        return None
    return F.broadcast(spark.createDataFrame(top_keys, skewed_keys.schema))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    weight: int = 1,
) -> DataFrame:
    """Join ``left``, which may be skewed, with ``right``, which has about ``weight`` rows per key.

    Left rows with a skewed key are salted by a hash of ``salt_cols``, and matching right rows are
    replicated for each salt value. Suitable for inner, left, semi and anti joins.
    """
    salted_left, replicated_right, join_keys = salt_skewed_keys(
        left, right, keys, salt_cols, weight
    )
    return salted_left.join(replicated_right, join_keys, how).drop("_salt")


def salt_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    weight: int = 1,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt any skewed keys for a join or cogroup, returning both sides and the join keys to use."""
    keys = list(keys)
    skewed_keys = find_skewed_keys(left, keys, weight)
    if skewed_keys is None:
        return left, right, keys
    # Compare keys as a struct for a null-safe match, since keys with nulls can be skewed too.
    lookup = skewed_keys.select(F.struct(*keys).alias("_key"), "_parts")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(lookup, F.struct(*keys) == F.col("_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_parts")

    n_salts = F.coalesce("_parts", F.lit(1))
    salted_left = with_salt(left, F.pmod(F.hash(*salt_cols), n_salts))
    replicated_right = with_salt(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_left, replicated_right, [*keys, "_salt"]


def aggregate_in_bounded_tasks(
    rows: DataFrame, n_rows: int, key: str, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate ``n_rows`` rows in tasks of about twice ``max_group_rows``, partitioned by ``key``.

    ``agg_fn`` must include ``key`` in its grouping columns and accept its own output as input. It
    also pre-aggregates skewed keys before the shuffle, so their duplicates do not overload a task.
    """
    spark = rows.sparkSession
    skewed_keys = find_skewed_keys(rows, [key])
    if skewed_keys is not None:
        lookup = skewed_keys.select(F.col(key).alias("_key"))
        join_condition = F.equal_null(key, "_key")
        partial_aggs = agg_fn(rows.join(lookup, join_condition, "left_semi"))
        rows = rows.join(lookup, join_condition, "left_anti").unionByName(partial_aggs)
    n_tasks = max(
        -(-n_rows // (2 * max_group_rows(spark))), spark.sparkContext.defaultParallelism
    )
    return agg_fn(rows.repartition(n_tasks, key))


def repartition_by_day(
    rows: DataFrame, day_rows: Mapping[str, int], hash_col: str
) -> DataFrame:
    """Repartition days with known row counts into tasks of up to about ``max_group_rows`` rows.

    Small days are bin-packed whole into shared tasks. A large day is split across dedicated tasks
    by a hash of ``hash_col``. A grouping that includes the added ``TASK`` column needs no further
    shuffle.
    """
    spark = rows.sparkSession
    max_rows = max_group_rows(spark)
    # Each day has a fixed overhead, so spread even small inputs across all cores.
    capacity = min(
        max_rows, sum(day_rows.values()) // spark.sparkContext.defaultParallelism
    )
    assignments = []
    n_tasks = 0
    remaining_capacity = 0
    for day, n_rows in sorted(day_rows.items()):
        n_splits = -(-n_rows // max_rows)
        if n_rows > remaining_capacity:
            n_tasks = n_tasks + n_splits
            remaining_capacity = capacity
        remaining_capacity -= n_rows
        assignments.append(
            {"dt": day, "_first": n_tasks - n_splits, "_parts": n_splits}
        )
    lookup = pa.Table.from_pylist(
        assignments, arrow_schema("dt string, _first int, _parts int")
    )
    return (
        rows.join(F.broadcast(spark.createDataFrame(lookup)), "dt", "left")
        .withColumn(TASK, F.col("_first") + F.pmod(F.hash(hash_col), "_parts"))
        .drop("_first", "_parts")
        .repartitionById(max(n_tasks, 1), TASK)
    )


def assign_range_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range partition rows by ``keys`` and ``order`` into numbered slices of roughly equal size.

    Range boundaries are sampled, so the result is materialized to keep them stable downstream.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order)
    return materialize(
        partitioned_df.withColumn(SLICE, F.spark_partition_id()), "slices"
    )


def slice_skewed_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    superset: DataFrame | None = None,
) -> DataFrame:
    """Split only the skewed groups into slices. Returns ``rows`` unchanged if there is no skew.

    If ``rows`` is expensive to compute, pass a cheaper ``superset`` to use for skew detection.
    """
    keys = list(keys)
    skewed_keys = find_skewed_keys(rows if superset is None else superset, keys)
    if skewed_keys is None:
        return rows
    sliced_df = assign_range_slices(
        rows.join(skewed_keys, keys, "left_semi"), keys, order
    )
    return rows.join(skewed_keys, keys, "left_anti").unionByName(
        sliced_df, allowMissingColumns=True
    )


def with_lags(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    max_lag: int,
) -> DataFrame:
    """Add lag columns ``<column>_1`` through ``<column>_<max_lag>``, computed per key.

    For sliced input, each slice is padded with the trailing rows of the preceding slices. No slice
    is empty, so replicating those rows to the next ``max_lag`` slices is always enough.
    """
    is_sliced = SLICE in rows.columns
    group_window = (
        Window.partitionBy(*keys, SLICE) if is_sliced else Window.partitionBy(*keys)
    )
    lag_window = group_window.orderBy(*order)
    lag_cols = {
        f"{name}_{offset}": F.lag(name, offset).over(lag_window)
        for name in columns
        for offset in range(1, max_lag + 1)
    }
    if not is_sliced:
        return rows.withColumns(lag_cols)
    overlap_df = (
        rows.filter(F.isnotnull(SLICE))
        .withColumn(
            "_from_end", F.row_number().over(group_window.orderBy(*map(F.desc, order)))
        )
        .filter(F.col("_from_end") <= max_lag)
        .withColumn(
            SLICE, F.explode(F.sequence(F.col(SLICE) + 1, F.col(SLICE) + max_lag))
        )
    )
    padded_df = rows.unionByName(overlap_df, allowMissingColumns=True)
    return (
        padded_df.withColumns(lag_cols).filter(F.isnull("_from_end")).drop("_from_end")
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running total of each non-null amount, up to and including the current row.

    Summing ``lit(1)`` gives row numbers. For sliced input, each slice computes a local running
    total and adds the total of earlier slices as an offset. Only keys that span a slice boundary
    have an offset, so there are fewer offsets than slices and they can be broadcast.
    """
    is_sliced = SLICE in rows.columns
    group_cols = [*keys, SLICE] if is_sliced else list(keys)
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = rows.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    if not is_sliced:
        return totals_df
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_{name}_carried" for name in amounts}
    offsets_df = (
        rows.filter(F.isnotnull(SLICE))
        .groupBy(*group_cols)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *group_cols,
            *(
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in amounts
            ),
        )
        .dropna(subset=list(offset_cols.values()))
    )
    return (
        totals_df.join(F.broadcast(offsets_df), group_cols, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(offset_cols[name]) for name in amounts}
        )
        .drop(*offset_cols.values())
    )
