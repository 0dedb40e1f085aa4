"""Readers for the input tables, each stored as ``NAME.parquet`` (file or directory) in one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import quoted
from quotelake.functions.dates import EPOCH
from quotelake.runtime.scratch import materialize
from quotelake.runtime.session import overrides
from quotelake.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def read_as_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that validate it."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_wide_parquet(
    spark: SparkSession, path: str, date_column: str = "Date"
) -> DataFrame:
    """Read a wide-format download written by pandas, converting nanosecond dates if needed."""
    with overrides(spark, {"spark.sql.legacy.parquet.nanosAsLong": True}):
        wide_df = materialize(spark.read.parquet(path).coalesce(1), "download")
    if dict(wide_df.dtypes).get(date_column) != "bigint":
        return wide_df
    micros = f"{quoted(date_column)} div 1000"
    return wide_df.withColumn(
        date_column, F.expr(f"timestampadd(MICROSECOND, {micros}, {EPOCH})")
    )


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added to it."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The file source only accepts a single file if the path is a glob pattern.
    path = f"{tables_dir}/{{{name}}}.parquet"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
