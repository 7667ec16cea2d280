import os
import tempfile

import pytest

from rentledger.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app="rentledger-tests")
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="rentledger-ckpt-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    from support import data_root
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from support import data_root
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rentledger-test-", dir="/tmp")
