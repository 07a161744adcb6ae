"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortflow.session import build_session

SECRET = "unit-test-secret"
TODAY = "2027-01-01"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]", app_name="cohortflow-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortflow-tests-"))
    session.conf.set("spark.cohortflow.secret", SECRET)
    session.conf.set("spark.cohortflow.today", TODAY)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
