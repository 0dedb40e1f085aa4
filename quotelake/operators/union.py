"""Union DataFrames with different schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import NoDataError


def union_batches(
    batches: Sequence[DataFrame], index_column: str | None = None
) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    If set, ``index_column`` stores each batch's position so deduplication can prefer the last one.
    """
    if not batches:
        raise NoDataError("there is no batch to combine")
    if index_column:
        batches = [
            df.withColumn(index_column, F.lit(index))
            for index, df in enumerate(batches)
        ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
