"""Shared fixtures: one local Spark session and DuckDB over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from kirana.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="kirana-tests",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "4g", "spark.sql.ansi.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kirana-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set next to the scale folders")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="kirana-test-")
