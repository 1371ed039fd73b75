import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfrank.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset and daylight saving expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Path to sample tables with enough data and preference signal to train models."""
    return str(sample_tables("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to the smallest sample tables, with hot keys and edge-case values added."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(sample_tables("sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="session", params=["shop_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(overrides: dict) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins so small data is planned like large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
