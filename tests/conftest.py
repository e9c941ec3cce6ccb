"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("graphdocs-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="graphdocs-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tiny(data_root):
    """Folder of the smallest table set."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="graphdocs-test-")


def lines_df(spark, values):
    """A line table from a list of strings."""
    return spark.createDataFrame([(v,) for v in values], "value STRING")
