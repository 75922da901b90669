"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from logloom.session import build_session, session_setting

pytest.register_assert_rewrite("tests.support", "tests.expected")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a non-UTC time zone to expose time-zone-dependent results."""
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.log.level": "ERROR",
            # Report completed tasks to the status tracker immediately.
            "spark.ui.liveUpdate.period": "0",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sf0.01 dataset path, preferring the variant with extra nulls and duplicates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    root = Path(os.environ["TEST_DATA_DIR"])
    return str(root / "odd" if (root / "odd").is_dir() else root / "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins and partition coalescing to exercise large-data plans."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request):
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("no_broadcast")
