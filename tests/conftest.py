"""Shared test fixtures: one local Spark session and the sample folders.

``TEST_DATA_DIR`` names the folder that holds the sample catalogue folders
``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tonearm.session import DEFAULT_CONF


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("tonearm-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tonearm-ckpt-"))
    yield session


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's outputs."""
    return str(tmp_path)
