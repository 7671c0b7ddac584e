"""Shared fixtures for the local Spark session and the sample tables."""

from __future__ import annotations

import os

import pytest

from nextpick.operators.joins import BROADCAST_BYTES_SETTING
from nextpick.runtime import build_session
from tests.awkward_tables import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "6g",
        # Queries on tiny tables finish too quickly for full JIT optimization to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # A zone with daylight saving and a half-hour offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory that contains the sample tables at each scale."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the small edge-case input tables and return their directory."""
    return write_input_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """Return a session that simulates large tables: no broadcasts, several partitions and many Arrow batches."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    return session


@pytest.fixture(params=["spark", "spark_without_broadcasts"])
def either_spark(request):
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)
