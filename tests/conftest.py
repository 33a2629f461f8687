"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from duebook.session import build_session
from tests.odd_tables import write_fuzzed_tables
from tests.support import InputFolder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler costs more than it saves on hundreds of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a zone far from UTC, with daylight saving, to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("local[*]", settings)


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    fuzzed_dir = tmp_path_factory.mktemp("odd")
    write_fuzzed_tables(small_dir, fuzzed_dir)
    return str(fuzzed_dir)


@pytest.fixture
def inputs(tmp_path) -> InputFolder:
    return InputFolder(tmp_path / "inputs")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
