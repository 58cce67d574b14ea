import os
import tempfile

import pytest

from skyfold.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="skyfold-test-")
    session = build_session("local[8]", "skyfold-tests", shuffle_partitions=8,
                            spark__checkpoint__dir=checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture
def tmp_dir(tmp_path):
    return str(tmp_path)
