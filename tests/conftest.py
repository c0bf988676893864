"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from rulesift.operators.skew import BROADCAST_LIMIT_KEY
from tests.odd_register import VARIANTS


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="smudged,no_rows,one_row",
        help="where jobs are compared with SQL, separated by commas: folders of TEST_DATA_DIR such"
        f" as sf0.01, or the altered registers {', '.join(VARIANTS)}",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["broadcast", "shuffle"])
def join_path(request, spark):
    """Run a test once with the default settings and once with broadcast joins disabled."""
    settings = {BROADCAST_LIMIT_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    if request.param == "shuffle":
        for name, value in settings.items():
            spark.conf.set(name, value)
    yield request.param
    for name in settings:
        spark.conf.unset(name)
