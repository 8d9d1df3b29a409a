"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from retentio.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="retentio-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def location(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"
