import os
import tempfile

import pytest

from cardlens.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="cardlens-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cardlens-test-")
