import os
import tempfile

import pytest

from velopanel.session import build_session, has_shared_dir


def data_root(scale: str) -> str:
    """Folder of one scale of the input tables, below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="velopanel-tests")
    if not has_shared_dir(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="velopanel-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")
