"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from gallerypulse import build_session
from gallerypulse.settings import BROADCAST_KEYS, DIRECT_SOLVE_UNKNOWNS, SLICE_ROWS
from tests.builders import DIMENSIONS, make_edge_case_tables, make_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Use an unusual offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return make_data_folder(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return make_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(DIMENSIONS, [])
    )


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with thresholds low enough to exercise large-table paths on small data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS.conf_key, "40")
    session.conf.set(BROADCAST_KEYS.conf_key, "0")
    session.conf.set(DIRECT_SOLVE_UNKNOWNS.conf_key, "0")
    return session
