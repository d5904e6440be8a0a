import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.compare import duck_connection


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("servicebay-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="servicebay-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_connection(sf01)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_connection(odd)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="servicebay-test-", dir="/tmp")
