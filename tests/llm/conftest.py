"""Table folder of the text operators' tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
