"""Shared fixtures: one local Spark session and the folder of test tables.

The tables folder comes from the TEST_DATA_DIR environment variable, which
holds sf0.001, sf0.01 and sf0.1. The session runs in a non-UTC time zone on
purpose: results must not depend on it.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("weatherlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="weatherlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    """Small tables with nulls, repeated rows and repeated keys, beside the scaled ones."""
    path = f"{data_dir}/odd"
    return path if os.path.isdir(path) else f"{data_dir}/sf0.001"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="weatherlens-test-")
