"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tests.awkward import write_edge_case_tables, write_raw_tables
from tests.support import LARGE_DATA_CONF, configured
from weathermart.session import build_session


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # Test queries are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of small queries; keeping their history only costs memory.
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("weathermart tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
