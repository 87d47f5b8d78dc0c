"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
import time
import uuid
from pathlib import Path

import pytest

from railgauge.session import build_session
from railgauge.sources.archive import SCHEMAS, Archive
from railgauge.sources.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.support import make_arrow_table, write_archive

# The suite runs thousands of tiny jobs, which do not benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() converts timestamps to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    log_path = tmp_path_factory.mktemp("logs") / "derby.log"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={log_path}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(make_arrow_table(schema, rows))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def awkward(spark, awkward_dir):
    return Archive(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def database_url():
    """Return a JDBC URL for a new in-memory database using Spark's embedded Derby (no server)."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
