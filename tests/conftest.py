import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from fleetmeter.session import local_session

    scratch = tempfile.mkdtemp(prefix="fleetmeter-tests-")
    s = local_session(cores=4, shuffle_partitions=4, scratch=scratch)
    yield s
    s.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="fleetmeter-case-")
