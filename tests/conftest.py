"""Spark session and dataset fixtures shared by all tests."""

import os

import pytest

from freightstar.session import build_session
from tests.datasets import generate_edge_case_tables, write_tables
from tests.worked_example import write_example


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Tests run thousands of short stages, which do not benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so test in one with a daylight saving gap.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    return {
        "sf0.01": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "example": write_example(tmp_path_factory.mktemp("example")),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
