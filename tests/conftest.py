import os
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The smallest scale of the test tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import build_session, ship_package

    s = build_session("local[4]", "tidewater-tests", shuffle_partitions=4,
                      checkpoint_dir=tempfile.mkdtemp(prefix="tidewater-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    ship_package(s)
    yield s
    s.stop()
