"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tallymill.session import MIN_HOT_ROWS, TILE_SIZE, build_session
from tallymill.sources.tables import SCHEMAS
from tests.made_up import make_edge_case_rows, write_tables

# Force large-data query plans on tiny inputs: disable broadcast joins and trigger salting, slicing and tiling.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_ROWS: "2",
    TILE_SIZE: "6",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sample_tables_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Build a session that retries failed tasks once, in a time zone far from UTC to expose time zone dependence."""
    session = build_session(
        "tallymill tests",
        master="local[4, 2]",
        settings={
            "spark.driver.memory": "4g",
            # The JVM's optimizing JIT compiler costs more than it saves across thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Run a test with the query plans used for large, skewed inputs."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_scale(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with the small-data query plans and once with the large-data plans."""
    with settings(spark, LARGE_DATA_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the path of the smallest sample dataset."""
    return sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path of a sample dataset large enough to evaluate estimates and models."""
    return sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the path of the largest sample dataset."""
    return sample_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with nulls, duplicates, ties, malformed lines and hot keys covering a third of the rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty table for every declared schema."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
