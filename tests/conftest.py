import os

import pytest

from souk.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="souk-tests", shuffle_partitions=4,
                      extra={"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                             "spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(data_root):
    return f"{data_root}/odd"
