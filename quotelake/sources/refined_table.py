"""Read and write the refined table's Parquet files and manage its catalog entry."""

from collections.abc import Collection, Iterator
from itertools import product
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quotelake.errors import QuoteLakeError
from quotelake.functions import quoted, string_literal
from quotelake.runtime import storage
from quotelake.runtime.scratch import materialize
from quotelake.schemas import DAILY_AGG, QUOTES, REFINED_COLUMNS, REFINED_TYPES, to_ddl
from quotelake.sources.lake import Lake
from quotelake.sources.parquet import (
    NULL_FOLDER,
    day_folders,
    encode_partition_value,
    decode_partition_column,
    listing,
    encode_partition_column,
    write_partitions,
)


def write_refined(refined: DataFrame, lake: Lake, gathered: bool = False) -> None:
    """Write refined rows to Parquet, overwriting only the partitions they belong to."""
    rows = encode_partition_column(refined)
    sort_columns = ["ticker", "trade_date"]
    write_partitions(
        rows, lake.refined, lake.refined_partitions, sort_columns, gathered=gathered
    )


def read_refined_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the refined Parquet files directly, bypassing the catalog."""
    with listing(spark):
        rows = spark.read.schema(to_ddl(REFINED_TYPES)).parquet(lake.refined)
    return decode_partition_column(rows).select(*REFINED_COLUMNS)


def read_refined(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the catalog table, restoring the partition columns to their schema positions."""
    return decode_partition_column(spark.table(lake.table_name)).select(
        *REFINED_COLUMNS
    )


def register_refined_table(
    spark: SparkSession, lake: Lake, rescan: bool = True
) -> None:
    """Create the catalog table or add its missing columns, then recover its partitions.

    If ``rescan`` is False, partition recovery is skipped for an existing table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(lake.database)}")
    storage.make_folder(spark, lake.refined)
    location = storage.qualify_path(spark, lake.refined)
    with listing(spark):
        if table_exists := spark.catalog.tableExists(lake.table_name):
            _check_same_table(spark, lake, location)
            _add_missing_columns(spark, lake)
        else:
            spark.sql(f"""
                CREATE TABLE {lake.table_name} ({to_ddl(REFINED_TYPES)}) USING parquet
                PARTITIONED BY ({", ".join(lake.refined_partitions)})
                LOCATION {string_literal(location)}
            """)
        if rescan or not table_exists:
            spark.catalog.recoverPartitions(lake.table_name)


def publish_days(
    refined: DataFrame,
    lake: Lake,
    days: Collection[str],
    removed_days: Collection[str] = (),
    gathered: bool = False,
) -> None:
    """Overwrite ``days`` in the catalog table with ``refined`` and drop ``removed_days``.

    Other days are left unchanged. Partitions that no longer have rows are dropped from the
    catalog and their files are archived under ``refined_retired``. Set ``gathered`` to skip the
    shuffle when rows are already clustered by partition.
    """
    spark = refined.sparkSession
    written_partitions = {(encode_partition_value(day),) for day in days}
    if lake.by_ticker:
        refined = materialize(refined, "refined")
        partition_values = refined.select("dt", "ticker").distinct().collect()
        written_partitions = {
            (encode_partition_value(day), ticker or NULL_FOLDER)
            for day, ticker in partition_values
        }
    write_refined(refined, lake, gathered)
    register_refined_table(spark, lake, rescan=False)

    existing_folders = _partition_folders(
        spark, lake, [*days, *removed_days] if lake.by_ticker else removed_days
    )
    stale_partitions = existing_folders.keys() - written_partitions
    archive_path = lake.run_path("refined_retired")
    if stale_partitions:
        spark.sql(
            f"ALTER TABLE {lake.table_name} DROP IF EXISTS {', '.join(_partition_specs(lake, stale_partitions))}"
        )
    for values in stale_partitions:
        storage.rename(
            spark,
            f"{lake.refined}/{existing_folders[values]}",
            f"{archive_path}/{existing_folders[values]}",
        )
    if written_partitions:
        specs = " ".join(_partition_specs(lake, written_partitions))
        spark.sql(f"ALTER TABLE {lake.table_name} ADD IF NOT EXISTS {specs}")


def _partition_folders(
    spark: SparkSession, lake: Lake, days: Collection[str]
) -> dict[tuple, str]:
    """Map partition values for ``days`` to the parent directory of their ``dataset`` partitions."""
    names_by_day = day_folders(spark, lake.refined) if days else {}
    folders = {
        (encode_partition_value(day),): names_by_day[day]
        for day in names_by_day.keys() & days
    }
    if not lake.by_ticker:
        return folders
    return {
        (*values, unquote(name).removeprefix("ticker=")): f"{folder}/{name}"
        for values, folder in folders.items()
        for name in storage.list_names(spark, f"{lake.refined}/{folder}")
        if name.startswith("ticker=")
    }


def _partition_specs(lake: Lake, partitions: Collection[tuple]) -> Iterator[str]:
    for values, dataset in product(partitions, (QUOTES, DAILY_AGG)):
        pairs = zip(lake.refined_partitions, map(string_literal, (*values, dataset)))
        yield f"PARTITION ({', '.join(map(' = '.join, pairs))})"


def _check_same_table(spark: SparkSession, lake: Lake, location: str) -> None:
    """Raise if the existing table has a different location or different partition columns."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {lake.table_name}").collect()
    locations = [row.data_type for row in details if row.col_name == "Location"]
    columns = spark.catalog.listColumns(lake.table_name)
    partition_columns = [column.name for column in columns if column.isPartition]
    location_matches = [storage.qualify_path(spark, path) for path in locations] == [
        location
    ]
    if not location_matches or partition_columns != lake.refined_partitions:
        raise QuoteLakeError(
            f"{lake.table_name} already exists over other files or with other partitions"
        )


def _add_missing_columns(spark: SparkSession, lake: Lake) -> None:
    existing_columns = spark.table(lake.table_name).columns
    if missing_columns := {
        name: dtype
        for name, dtype in REFINED_TYPES.items()
        if name not in existing_columns
    }:
        spark.sql(
            f"ALTER TABLE {lake.table_name} ADD COLUMNS ({to_ddl(missing_columns)})"
        )
