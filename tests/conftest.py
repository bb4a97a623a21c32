import os

import pytest

from routemark.operators.matching import Catalog
from routemark.session import session_builder
from tests import samples
from tests.helpers import make_events_df, make_rules_df, session_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = (
        session_builder("routemark-tests")
        .master("local[*, 2]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of the sample tables", False
    )


@pytest.fixture(scope="session")
def catalog(spark):
    return Catalog(make_rules_df(spark, samples.RULES))


@pytest.fixture(scope="session")
def log(spark):
    return make_events_df(spark, samples.EVENTS)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, so queries are planned as if every table were large."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def destination(tmp_path):
    return str(tmp_path / "destination")
