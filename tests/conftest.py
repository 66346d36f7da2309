import os
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()
# Python workers import the library from the checkout
_REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = _REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="learnlake-test-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("learnlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.conf.set("learnlake.test.scratch", scratch)
    yield s


@pytest.fixture()
def scratch(spark):
    base = spark.conf.get("learnlake.test.scratch")
    return tempfile.mkdtemp(prefix="run-", dir=base)


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables in the test data folder")
    return odd
