import os
import tempfile

import pytest

from tidecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    os.environ["TEST_DATA_DIR"]  # the folder holding sf0.001, sf0.01 and sf0.1
    scratch = tempfile.mkdtemp(prefix="tidecast-test-")
    session = build_session("local[4]", shuffle_partitions=8,
                            spark__checkpoint__dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
