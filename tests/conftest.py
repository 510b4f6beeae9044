import pytest

from litsieve.session import build_session
from litsieve.sources.store import Store
from tests.odd_tables import write_edge_case_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC time zone to catch results that depend on it.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def given():
    """Return the folder of the provided sample tables."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a folder of small edge-case tables with nulls, duplicates, ties and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["given", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)
