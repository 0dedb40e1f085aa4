"""DataFrame utilities shared by several operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.skew import broadcast_if_small, salted_join
from quotelake.runtime.scratch import materialize
from quotelake.runtime.session import overrides

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}


def checkpoint_to_scratch(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and clean up its upstream shuffle files."""
    with overrides(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, name)


def partition_count(total: int | None, max_per_partition: int) -> int:
    """Return the number of partitions needed to hold ``total``, with a minimum of one."""
    return max(1, -(-(total or 0) // max_per_partition))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def texts_with_ids(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, text_or_empty().alias("text")).filter(
        "doc_id IS NOT NULL"
    )


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest input columns in a ``row`` struct to avoid name collisions with added ``columns``."""
    working_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *working_columns)


def unnest_columns(df: DataFrame, *result_names: str) -> DataFrame:
    """Undo ``nest_columns``. Result columns replace same-named input columns or are appended."""
    input_names = df.schema["row"].dataType.names
    restored_columns = [
        name if name.lower() in result_names else F.col("row")[name].alias(name)
        for name in input_names
    ]
    existing_names = {name.lower() for name in input_names}
    return df.select(
        *restored_columns,
        *(name for name in result_names if name not in existing_names)
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    """Left-join a lookup table unique on ``join_key``: broadcast if small, otherwise salted."""
    hinted_df = broadcast_if_small(lookup_df)
    if hinted_df is lookup_df:
        return salted_join(df, lookup_df, [join_key], [salt_column], "left")
    return df.join(hinted_df, join_key, "left")


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so it is always shuffled.

    Spark would otherwise broadcast it while its files are small, which does not bound its in-memory
    size and hides the cost of the join on a larger corpus.
    """
    return df.hint("merge")


def null_safe_key(column: str) -> Column:
    """Build a non-null string join key that preserves equality, so nulls match each other."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class, since executors may lack this package."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
