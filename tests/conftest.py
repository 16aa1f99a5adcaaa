"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from gaugeflow.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a Spark session with task retries and a deliberately non-UTC time zone."""
    repo_root = str(Path(__file__).resolve().parents[1])
    session = build_session(
        "tests",
        local_cores=4,
        settings={
            "spark.master": "local[4,2]",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.executorEnv.PYTHONPATH": repo_root,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
