import os

import pytest

from reelvox.session import build_session


def data_dir(name: str) -> str:
    """A folder of the test tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="reelvox-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
