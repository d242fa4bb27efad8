from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from recordflow import Endpoints
from recordflow.operators.skew import HOT_KEY_ROWS_CONF
from recordflow.session import clone_session
from tests import awkward_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks like a cluster and is tuned to start many small jobs quickly.

    The session time zone has a DST transition within the test data's date range, to expose time zone dependence.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.debug.maxToStringFields", "100000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_scale(spark):
    """Create a session that simulates large tables by disabling broadcast joins and lowering the hot-key threshold."""
    settings = {
        HOT_KEY_ROWS_CONF: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(spark, settings)


@pytest.fixture
def endpoints(tmp_path):
    return Endpoints(str(tmp_path))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(scope="session")
def sample():
    return data_dir("sf0.01")


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    """Parametrize a test over the sample, edge-case and empty person table directories."""
    return request.getfixturevalue(request.param)
