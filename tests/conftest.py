import os
import tempfile

import pytest

from paddock.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paddock-tests-", dir="/tmp")
    session = build_session(
        "local[4]", "paddock-tests",
        {"spark.sql.shuffle.partitions": "8",
         "spark.ui.enabled": "false",
         "spark.checkpoint.dir": f"{scratch}/checkpoints",
         "spark.sql.warehouse.dir": f"{scratch}/warehouse",
         "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"
