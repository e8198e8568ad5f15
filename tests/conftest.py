import os
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.overlap import ConcurrentTestPlugin
from tests.support import read_rows, make_table_opener, write_source_tables


def pytest_addoption(parser):
    parser.addoption(
        "--one-by-one", action="store_true", help="do not run tests at the same time"
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "alone: the test changes shared state, so no other may run beside it"
    )
    if not config.getoption("--one-by-one", False):
        config.pluginmanager.register(ConcurrentTestPlugin())


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so use one far from UTC with daylight saving.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Skipping checksum files halves the time to write many small files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def past_dir(sample_dir, tmp_path_factory):
    """Return a directory of sample data with the models' prediction targets removed or masked."""
    cutoff = date(2023, 2, 5)
    events = [
        row
        for row in read_rows(sample_dir, "web_events")
        if row["event_time"] and row["event_time"].date() <= cutoff
    ]
    films = [
        row | {"rating": 1.0} if row["film_year"] == 1989 and row["rating"] else row
        for row in read_rows(sample_dir, "actor_films")
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("past"), web_events=events, actor_films=films
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def stored(spark, target):
    return make_table_opener(spark, target)
