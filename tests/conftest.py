"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from wardlight.session import build_session, overridden


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small(samples):
    return str(samples / "sf0.01")


@pytest.fixture
def data(tmp_path):
    """Return a temporary path for the input tables a test writes."""
    return str(tmp_path / "data")


@pytest.fixture
def work(tmp_path):
    """Return a temporary path for the state a job persists between runs."""
    return str(tmp_path / "work")
