"""Shared Spark session for the tests: local, UTC, small shuffles, scratch folders."""

from __future__ import annotations

import tempfile

import pytest

from tests.compare import data_root


@pytest.fixture(scope="session")
def spark():
    from tripmart.session import build_session

    scratch = tempfile.mkdtemp(prefix="tripmart-tests-", dir="/tmp")
    session = build_session(
        "tripmart-tests", "local[*]", 8,
        {"spark.sql.warehouse.dir": f"{scratch}/warehouse",
         "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    # The checkpoint folder is a launch setting; where the environment names none,
    # checkpoints go to this run's scratch folder.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")

