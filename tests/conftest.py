from __future__ import annotations

import os
from pathlib import Path

import pytest

from halfstar.session import build_session
from halfstar.sources.tables import SCHEMAS
from tests.tables import EDGE_CASE_ROWS, add_file, build_arrow_table, read_table_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    """Return a directory of the sample tables, each with a second file of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name in SCHEMAS:
        add_file(data_dir, name, read_table_rows(sample_dir, name))
        add_file(data_dir, name, EDGE_CASE_ROWS[name])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        add_file(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema or input table name."""
    return lambda rows, schema: spark.createDataFrame(build_arrow_table(rows, schema))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(configure):
    """Disable automatic broadcast joins so that operators use their large-table code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
