"""Shared fixtures: one local Spark session and the folder of cohort tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))
# Python workers import the package too; they inherit this at session start.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from locusdepth.session import build_session

    work = tempfile.mkdtemp(prefix="locusdepth-tests-")
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(work, "shared"),
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark) -> str:
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="locusdepth-out-")
