import os
import tempfile

import pytest

from tidyledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidyledger-tests-")
    session = build_session("local[4]", app_name="tidyledger-tests", shuffle_partitions=4,
                            spark__checkpoint__dir=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
