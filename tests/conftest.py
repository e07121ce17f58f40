"""Shared fixtures: a lightweight Spark session and the test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_market import write_edge_case_market
from tickyield import build_session

# The unusual time zone checks that results are time zone independent.
# The other settings favour fast startup over peak performance.
SPARK_CONF = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.wholeStage": "false",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "local[*]", {**SPARK_CONF, "spark.sql.warehouse.dir": warehouse_dir}
    )
    yield session
    session.stop()


def shared_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_market() -> str:
    return shared_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_market() -> str:
    return shared_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_market() -> str:
    return shared_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("odd-market"))
