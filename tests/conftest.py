"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from salescast.session import build_session
from tests import shops

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with midnight DST transitions to expose time zone dependencies."""
    session = build_session(
        "salescast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.fallback": "false",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings until the end of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Disable broadcast joins and partition coalescing so small inputs exercise the large-data code paths."""
    monkeypatch.setattr("salescast.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def samples():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample data sets sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def busy_shop(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("messy"), shops.make_messy_dataset()
    )


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("small"), shops.make_small_dataset()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})
