import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from beatbook.schema import TABLES
from tests.awkward_data import write_edge_case_data
from tests.helpers import LARGE_DATA_CONF, add_parquet_file, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # A large UTC offset with DST exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(tmp_dir)
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        add_parquet_file(tmp_dir, table, [])
    return str(tmp_dir)


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield
