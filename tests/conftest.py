"""Shared fixtures: the Spark session, the sample tables, and a dirty copy of those tables."""

import os
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from chainage.session import DEFAULT_SPARK_CONF
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from tests.damage import write_dirty_copy
from tests.helpers import TableFactory, connect_duckdb

# The tests run thousands of tiny queries, so runtime is dominated by compilation and by the subprocesses
# Hadoop spawns to set local file permissions.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    + " -Djdk.lang.Process.launchMechanism=VFORK" * (sys.platform == "linux")
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULT_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def damaged_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("damaged")
    write_dirty_copy(Path(sample_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "damaged_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample tables and their dirty copy."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sql(data_dir) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(data_dir)


@pytest.fixture
def tiny(spark, tiny_dir) -> SurveyData:
    return SurveyData(spark, tiny_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tables(spark) -> TableFactory:
    return TableFactory(spark)
