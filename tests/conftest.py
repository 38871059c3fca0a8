"""Spark session and table fixtures shared by all tests."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from quayside.operators.joins import BROADCAST_LIMIT_SETTING
from quayside.session import build_session
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables
from tests.model.world import ReferenceModel
from tests.odd_tables import write_edge_case_tables

# The tests run a lot of code on small data, so the JVM's optimising compiler is not worth its overhead.
SHORT_RUN_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir} {SHORT_RUN_JVM_OPTIONS}",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.checkpoint.dir": str(spark_dir / "shared"),
    }
    # Start in a temp directory so that, as on a cluster, workers cannot import the library from their working directory.
    with chdir(spark_dir):
        session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with broadcast joins disabled, so that joins shuffle as they do on large data."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def working(warehouse):
    return WorkingTables(warehouse)


@pytest.fixture(scope="session")
def small():
    return ReferenceModel(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"))


@pytest.fixture(scope="session")
def medium():
    return ReferenceModel(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small.folder, data_dir)
    return ReferenceModel(str(data_dir))
