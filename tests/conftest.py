import os
import tempfile

import pytest

from lakemend.session import local_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session("lakemend-tests", cores=4, shuffle_partitions=8, checkpoint_dir=work, driver_memory="4g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
