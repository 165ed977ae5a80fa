"""Shared by the tests of the document operators."""

from __future__ import annotations

import time
from contextlib import contextmanager

import pytest


@pytest.fixture
def time_limit():
    """A block that must end within some seconds."""
    @contextmanager
    def limit(seconds: float):
        begun = time.monotonic()
        yield
        assert time.monotonic() - begun < seconds

    return limit
