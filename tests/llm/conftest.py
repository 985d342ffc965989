import pytest

from tests.compare import get_sample_data_dir


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the sample corpus directory, which contains 1,000 generated documents and their related tables."""
    return get_sample_data_dir("sf0.01")
