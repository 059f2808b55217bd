"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import lookup
from spokeflow.workspace import get_shared_folder, create_small_dataframe
from tests import odd_tables
from tests.comparing import CachedQueryRunner

# The tests run thousands of tiny jobs, producing lots of generated code and short-lived objects.
FAST_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with task retries and a DST time zone that must not affect results."""
    session = (
        SparkSession.builder.master("local[4,2]")
        .appName("spokeflow tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def town(spark: SparkSession) -> CachedQueryRunner:
    """Return a runner for the sf0.001 dataset of a few thousand realistic rides."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return CachedQueryRunner(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    )


@pytest.fixture(scope="session")
def city(town: CachedQueryRunner) -> CachedQueryRunner:
    """Return a runner for the 10x larger sf0.01 dataset, big enough to test model error bounds."""
    return CachedQueryRunner(
        town.spark, os.path.join(os.path.dirname(town.folder), "sf0.01")
    )


@pytest.fixture(scope="session")
def odd(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> CachedQueryRunner:
    """Return a runner for a few hundred rides covering data quality edge cases."""
    return CachedQueryRunner(
        spark, odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(params=["town", "odd"])
def tables(request: pytest.FixtureRequest) -> CachedQueryRunner:
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from tuples and a schema string."""
    return lambda rows, schema: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def scratch_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that counts the bytes added to the shared folder during the test."""
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    initial_paths = set(folder.rglob("*"))
    return lambda: sum(
        path.stat().st_size for path in set(folder.rglob("*")) - initial_paths
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Disable partition coalescing and broadcasts to simulate large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(lookup.MAX_BROADCAST_BYTES, "0")
