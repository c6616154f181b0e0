import pytest


@pytest.fixture(scope="session")
def corpus_folder(data_root) -> str:
    """Return the directory of a sample dataset with 1,000 documents."""
    return str(data_root / "sf0.01")
