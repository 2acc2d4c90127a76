import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a local scratch folder serves as checkpoint dir.
    scratch = tempfile.mkdtemp(prefix="stratus-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stratus-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def tables_mid():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tables_odd():
    return f"{data_root()}/odd"
