"""Shared fixtures: one local session for the whole run and the test-data root."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakeforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "lakeforge-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="lakeforge-test-ckpt-"),
               "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="lakeforge-test-")
