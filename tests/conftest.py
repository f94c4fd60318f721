"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import make_edge_case_tables, write_sources
from tests.support import FORCE_SHUFFLE_SETTINGS, settings

# The tests run thousands of small queries, so these settings favour fast startup over throughput.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
SMALL_QUERY_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{JAVA_OPTIONS} -Dderby.system.home={temp_dir}",
        )
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config(map=SMALL_QUERY_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield


def sample_tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_data():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def medium_data():
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))
