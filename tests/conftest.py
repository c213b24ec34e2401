"""Shared fixtures. ``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``."""

import os

import pytest

from swipewatch.operators.skew import SLICE_ROWS_SETTING
from swipewatch.session import build_session
from swipewatch.sources.store import Store
from tests.compare import session_setting
from tests.samples import make_edge_case_tables, write_tables

# The time zone is deliberately not UTC: no result may depend on it. The other settings speed up small jobs.
TEST_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def tiny_slices(spark, monkeypatch):
    """Treat any key with more than a few rows as skewed, so small tables exercise the large-table code paths."""
    monkeypatch.setattr("swipewatch.operators.splits.MAX_COLLECTED_KEYS", 100)
    with session_setting(spark, SLICE_ROWS_SETTING, "3"):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request):
    if request.param == "split groups":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
