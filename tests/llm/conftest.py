"""Fixtures for the corpus operators."""

import pytest

from tests.building import get_sample_dir


@pytest.fixture(scope="session")
def tables_dir() -> str:
    """Return the directory of the smallest sample tables."""
    return str(get_sample_dir())
