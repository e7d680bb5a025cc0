import os
import tempfile

import pytest

from matchcast import session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = (session.builder("matchcast-tests", cores="*", shuffle_partitions=8)
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="matchcast-tests-"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    session.prepare(s)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
