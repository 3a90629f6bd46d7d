"""Shared fixtures: a local Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchflow import settings
from matchflow.session import build_session, default_settings
from matchflow.sources.topics import ParquetTopic
from matchflow.storage.folders import Folder
from tests import samples

# Thresholds low enough for a few hundred rows to hit the code paths for hot keys and tables too large to broadcast.
LOW_THRESHOLD_CONF = {
    settings.HOT_KEY_ROWS.key: "7",
    settings.BROADCAST_BYTES.key: "32",
    settings.FILTER_KEYS.key: "1",
    settings.TASK_GRAPH_LINKS.key: "20",
    settings.TASK_BATCH_ROWS.key: "7",
    settings.DATABASE_CONNECTIONS.key: "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "matchflow tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so the tests use one that is far from UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # The tests run many tiny jobs, for which the JVM's optimizing compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with default_settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def topic(folder: Folder) -> ParquetTopic:
    return ParquetTopic((folder / "topic").create())


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Dataset with about 10,000 stored events and 3,000 messages."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Dataset ten times the size of ``data_dir``, for behavior that only appears at scale."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def league_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_predictable_league(tmp_path_factory.mktemp("league"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
