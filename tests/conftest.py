import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.oracle import duckdb_over


@pytest.fixture(scope="session")
def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 is given by the environment, with no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tarmac-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tarmac-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{work}/shared")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def small_db(small_dir):
    return duckdb_over(small_dir)


@pytest.fixture(scope="session")
def odd_db(odd_dir):
    return duckdb_over(odd_dir)
