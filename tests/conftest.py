import os

import pytest

from ledgerlens.session import local_session


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=8, app="ledgerlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")
