"""Fixtures for the shared Spark session and per-test config overrides."""

from __future__ import annotations

import pytest

from twinsift.operators.crowding import ROWS_PER_KEY_SETTING
from twinsift.session import session_builder


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("twinsift-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["ordinary keys", "crowded keys"])
def either_plan(request, configure):
    """Run a test twice: with the current config, and with any key that has more than four rows treated as skewed."""
    if request.param == "crowded keys":
        configure(ROWS_PER_KEY_SETTING, 4)
