import os
import tempfile

import pytest

from tally.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="tally-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tally-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder per test for written tables and streaming progress."""
    return tempfile.mkdtemp(prefix="tally-test-")
