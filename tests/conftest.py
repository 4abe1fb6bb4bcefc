"""Shared fixtures: one local Spark session and the folders of the given tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ordercraft.session import build_session
from stored_tables import data_dir

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ordercraft-test-")
    session = build_session("local[4]", "ordercraft-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")
