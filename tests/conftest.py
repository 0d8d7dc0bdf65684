from __future__ import annotations

import os
from pathlib import Path

import hypothesis
import pytest

from reachmart.session import build_session
from reachmart.sources.raw import RawTables
from reachmart.warehouse.store import MONTH_BYTES_SETTING, Warehouse
from tests import landed

# Disable shrinking: each example is a Spark job over many values, and shrinking a failure would run hundreds of them.
hypothesis.settings.register_profile(
    "spark", max_examples=15, deadline=None, phases=[hypothesis.Phase.generate]
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms3g",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_folder() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def scrambled_folder(spark, tiny_folder, tmp_path_factory) -> str:
    return landed.write_tables(
        tmp_path_factory.mktemp("scrambled"), **landed.scrambled(tiny_folder, seed=7)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return landed.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_raw(spark, tmp_path_factory):
    """Return a factory that builds raw tables from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: RawTables(
        spark, landed.write_tables(tmp_path_factory.mktemp("raw"), **tables)
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def as_if_large(configure):
    """Force daily partitioning of fact tables and prevent truncation of file lists in query plans."""
    configure({MONTH_BYTES_SETTING: "0", "spark.sql.maxMetadataStringLength": "100000"})
