"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from stockflow.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app_name="stockflow-tests", shuffle_partitions=8,
                          extra_conf={"stockflow.scan.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request, data_root) -> str:
    """The smallest scale and the copy with nulls, repeated rows and repeated keys."""
    return f"{data_root}/{request.param}"
