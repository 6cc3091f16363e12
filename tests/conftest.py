import os

import pytest

from strata.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("strata-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
