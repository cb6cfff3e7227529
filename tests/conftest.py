import os

import pytest

from starmart import build_session
from starmart.operators.joins import CODE_TABLE_BYTES_SETTING
from starmart.operators.skew import HOT_GROUP_ROWS_SETTING
from tests.odd_rows import build_edge_case_tables
from tests.rows import write_source

pytest.register_assert_rewrite("tests.support")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with low thresholds, so a few hundred rows exercise the large-table code paths.

    Its time zone skips 30 December 2011, which exposes any use of time-zone-aware timestamps.
    """
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS_SETTING, "25")
    session.conf.set(CODE_TABLE_BYTES_SETTING, "0")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory that writes the given rows to a new source directory; omitted tables are empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)
