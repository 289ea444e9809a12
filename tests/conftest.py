import os
import tempfile

import pytest

from meridian.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("meridian-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g",
                                   "spark.checkpoint.dir": tempfile.mkdtemp(prefix="meridian-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="meridian-test-")
