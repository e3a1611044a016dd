import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str = "sf0.01") -> str:
    """Table folder of one scale under TEST_DATA_DIR (required, no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from revlens.session import build_session

    session = build_session("local[*]", shuffle_partitions=8, app="revlens-tests")
    yield session
    session.stop()
