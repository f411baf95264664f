"""Shared fixtures: one local Spark session, the test-data folder, DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR; required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from eventflow.session import build_session, checkpoint_dir

    session = build_session(master="local[4]", app_name="eventflow-tests", shuffle_partitions=8)
    checkpoint_dir(session, fallback=tempfile.mkdtemp(prefix="eventflow-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()
