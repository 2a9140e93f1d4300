"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from barlytics.session import build_session
from barlytics.sources.dataset import Dataset
from tests.odd_tables import write_edge_case_tables

# On tables this small, the JVM's optimising compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Yield a local session in a daylight saving time zone. Results must not depend on the zone."""
    session = build_session(
        "barlytics-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the deliberately dirty edge-case dataset and return its directory."""
    dataset_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(dataset_dir)
    return str(dataset_dir)


@pytest.fixture
def odd(spark, odd_dir) -> Dataset:
    """Return the edge-case dataset."""
    return Dataset(spark, odd_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case dataset directories."""
    return request.getfixturevalue(request.param)
