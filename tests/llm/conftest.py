"""Shared fixture for the sample corpus."""

import pytest

from tests.support import data_folder


@pytest.fixture(scope="session")
def sample():
    """Return the directory containing 1,000 sample documents, their labels and a benchmark."""
    return data_folder("sf0.01")
