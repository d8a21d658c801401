import os

import pytest

from tidewater.session import local_session, work_dir


@pytest.fixture(scope="session")
def spark():
    session = local_session(shuffle_partitions=8)
    work_dir(session)  # a private checkpoint folder when the session names none
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")
