"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import SparkConf

from podlake.session import build_session


def data_dir(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    # Tables outlive a session, so every test run gets a new folder inside the shared one.
    shared = SparkConf().get("spark.checkpoint.dir", "/tmp")
    os.makedirs(shared, exist_ok=True)
    session = build_session("local[8]", app_name="podlake-tests", extra={
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir=shared),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
