import os
import tempfile

import pytest

from manyfold.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="manyfold-test-ckpt-")
    session = build_session("manyfold-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_folder():
    return os.path.join(DATA_DIR, "odd")
