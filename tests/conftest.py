"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tripmill.session import build_session
from tripmill.sources.lake import Lake

# Small jobs are dominated by the overhead of code compilation, local file creation and checksums.
_SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone.

    Failed tasks are retried, as on a cluster.
    """
    session = build_session(
        "tripmill-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            **_SMALL_DATA_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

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
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def _get_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(params=["typical_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
