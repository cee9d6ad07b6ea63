import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    from sheetlake.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=8, app_name="sheetlake-tests")
    yield session
    session.stop()
