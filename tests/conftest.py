"""Shared fixtures: a local Spark session, sample tables and empty lakes."""

import os
from uuid import uuid4

import pytest

from quotelake.operators.skew import MAX_GROUP_ROWS_SETTING
from quotelake.runtime.session import build_session, overrides
from quotelake.sources.lake import Lake
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone with DST, to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_tables_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"), table=f"quotes_{uuid4().hex}")


@pytest.fixture
def tiny_groups(spark):
    """Treat keys with more than 20 rows as skewed, so that small inputs exercise skew handling."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with overrides(spark, {MAX_GROUP_ROWS_SETTING: 20, **no_coalesce_conf}):
        yield
