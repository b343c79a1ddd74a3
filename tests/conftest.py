from __future__ import annotations

import os
from itertools import count

import pytest

from prorrata import build_session
from tests.awkward import EdgeCaseDataGenerator
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return EdgeCaseDataGenerator(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tables(tmp_path):
    """Return a factory that writes the given tables to a new directory and returns its path."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"tables{next(counter)}", **rows_by_table
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
