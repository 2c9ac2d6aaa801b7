import os
import tempfile

import pytest

from workline.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="workline-test-")
    s = build_session("local[4]", 4, checkpoint_dir=ckpt, driver_memory="6g")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return os.path.join(data_dir(), "sf0.001")
