"""Shared fixtures: one local Spark session per test run, and the folders of test tables."""

import os
import tempfile

import pytest

from mateflow.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mateflow-test-")
    session = build_session("local[8]", app_name="mateflow-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                  "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()
