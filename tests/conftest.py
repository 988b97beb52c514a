"""Shared fixtures for the Spark session and input table sets."""

import os

import hypothesis
import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import Tables, write_tables
from transitloom.operators.ordering import MAX_GROUP_ROWS_CONF
from transitloom.session import build_session

# Disable timing checks so that property tests are not flaky on a busy machine.
hypothesis.settings.register_profile(
    "patient", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("patient")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="built-0,sf0.01",
        help="comma-separated table sets: built-<seed> for generated odd rows, or a folder in TEST_DATA_DIR",
    )
    parser.addoption(
        "--setting",
        action="append",
        default=[],
        help="a further session setting, as key=value",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory):
    """Create a Spark session in a daylight-saving time zone to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    settings.update(
        setting.split("=", 1) for setting in pytestconfig.getoption("setting")
    )
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table_set(tmp_path_factory):
    """Look up a set of tables by name, building it on first use."""
    cache = {}

    def get_table_set(name):
        if name not in cache and name.startswith("built-"):
            cache[name] = write_tables(
                tmp_path_factory.mktemp(name),
                **make_edge_case_tables(int(name.partition("-")[2]))
            )
        elif name not in cache:
            cache[name] = Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))
        return cache[name]

    return get_table_set


@pytest.fixture
def tables(request, table_set):
    return table_set(request.param)


@pytest.fixture
def built(table_set):
    return table_set("built-0")


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(settings):
    """Treat any group with more than four rows as too large for a single task."""
    settings({MAX_GROUP_ROWS_CONF: "4"})
