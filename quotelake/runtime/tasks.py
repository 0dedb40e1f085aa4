"""Helpers for applying a Python function to each file in a DataFrame within Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work, unless ``df`` has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if 2 * df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of a task's Arrow record batches as dictionaries."""
    for batch in batches:
        yield from batch.to_pylist()


def map_files(
    files_df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    batch_size: int = 1000,
) -> DataFrame:
    """Apply ``func`` to each row of ``files_df`` and return the yielded rows as a DataFrame."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result for file_row in iter_rows(batches) for result in func(file_row)
        )
        for chunk in batched(results, batch_size):
            yield pa.RecordBatch.from_pylist(list(chunk), output_schema)

    return files_df.mapInArrow(process_batches, schema)
