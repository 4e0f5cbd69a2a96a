import os
from pathlib import Path

import pytest

from celscope.operators import skew
from celscope.session import get_session
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths on small inputs: disable automatic broadcast joins and split hot keys."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_path(request) -> str:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return request.param


@pytest.fixture
def far_from_utc(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        yield
