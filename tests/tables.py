"""Where the tests find their tables."""

from __future__ import annotations

import os

import pytest


def data_dir() -> str:
    """The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table sets."""
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path
