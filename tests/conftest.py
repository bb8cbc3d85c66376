"""Shared fixtures for the Spark session and test tables."""

import pytest

from tallyglass.session import build_session
from tallyglass.settings import configured
from tallyglass.workspace import CHECKPOINT_DIR
from tests.odd_tables import write_tables
from tests.support import LARGE_SCALE_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyglass tests", local_cores=4, **{"spark.ui.showConsoleProgress": "false"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
        with configured(
            session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            session.conf.set(CHECKPOINT_DIR, checkpoint_dir)
    return session


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), rows_per_table=0)


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture(params=["small", "huge"])
def either_route(request, spark):
    """Run a test against both the small-scale and large-scale code paths."""
    with configured(spark, LARGE_SCALE_CONFIG if request.param == "huge" else {}):
        yield
