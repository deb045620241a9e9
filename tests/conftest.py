"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession
from tests.tables import write_tables
from txlake.session import build_session
from txlake.sources.tables import read_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lab_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def data(spark, tmp_path):
    """Factory that writes the given tables to a new directory and returns its path. Other tables are written empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"data{next(counter)}", **tables)


@pytest.fixture
def table(spark, data):
    """Factory that builds a DataFrame for the named source table from the given rows."""
    return lambda name, rows: read_table(spark, data(**{name: rows}), name)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values, and unset them on teardown."""
    overridden_keys = set()

    def set_conf(values: dict[str, str]) -> None:
        overridden_keys.update(values)
        for key, value in values.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
