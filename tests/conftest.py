"""Shared fixtures: one local Spark session and scratch folders."""

from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from snapshot_ledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="snapshot-ledger-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "8g", "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledger-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    """A fresh scratch folder for tests that write."""
    return tempfile.mkdtemp(prefix="ledger-test-")
