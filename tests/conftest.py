import os
from pathlib import Path

import pytest

from playledger import settings
from playledger.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return a SparkSession in a time zone with DST, which must not affect any result."""
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": False,
            "spark.log.level": "ERROR",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a SparkSession that simulates large inputs: no auto-broadcast or coalescing, and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set(settings.HOT_KEY_ROWS, 8)
    session.conf.set(settings.PARTITION_DAYS, 30)
    session.conf.set(settings.PARTITION_IDS, 50)
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))
