"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotelake.errors import QuoteLakeError
from quotelake.runtime.storage import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise QuoteLakeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


@cache
def _application_folder(application_id: str, parent: str) -> str:
    path = f"{parent}/quotelake-{application_id}-{uuid4().hex[:8]}"
    ManagedFolder(SparkSession.active(), path).remove_on_exit()
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, cleaned up on scope or application exit."""
    application_id = spark.sparkContext.applicationId
    base_dir = _scope.get() or _application_folder(application_id, shared_folder(spark))
    return f"{base_dir}/{name}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch files on exit so they do not accumulate in long-running jobs."""
    scope_dir = ManagedFolder(spark, scratch_path(spark, "scope"))
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read the result back.

    This truncates the lineage, survives executor loss, and gives downstream steps accurate size
    statistics and column pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
