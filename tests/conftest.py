import os
from pathlib import Path

import pytest

from ranksmith.runtime.session import build_session, session_settings
from tests.awkward_tables import generate_edge_case_tables, write_data_folder
from tests.support import LARGE_SCALE_CONF

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # The remaining settings only reduce per-job overhead, since the tests run thousands of tiny jobs.
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("ranksmith-tests", "local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folder sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample tables", "awkward tables"])
def data_dir(request, data_root, awkward_dir):
    return (
        awkward_dir if request.param == "awkward tables" else str(data_root / "sf0.01")
    )


@pytest.fixture
def large_scale_plans(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small-scale plans", "large-scale plans"])
def any_plans(request, spark):
    with session_settings(
        spark, LARGE_SCALE_CONF if request.param == "large-scale plans" else {}
    ):
        yield
