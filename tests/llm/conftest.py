import pytest


@pytest.fixture(scope="session")
def tiny_tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_tables(data_root):
    return str(data_root / "sf0.01")
