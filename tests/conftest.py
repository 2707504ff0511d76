import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from courseloom.session import build_session
from courseloom.sources.scratch import scratch_scope
from courseloom.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_TABLE_SETTINGS, session_setting, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset with daylight saving exposes any reliance on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def nothing_is_small(spark):
    """Force operators to use their large-table code paths."""
    with ExitStack() as stack:
        for setting in LARGE_TABLE_SETTINGS.items():
            stack.enter_context(session_setting(spark, *setting))
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over the sample tables and the edge-case tables (on large-table code paths)."""
    if request.param == "awkward":
        request.getfixturevalue("nothing_is_small")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
