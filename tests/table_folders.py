"""Where the tests find the landed tables."""

from __future__ import annotations

import os
from pathlib import Path


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under TEST_DATA_DIR (which must be set)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
