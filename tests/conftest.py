import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from bookguard.session import SESSION_SETTINGS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bookguard-test-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("bookguard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "state"))
    )
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
