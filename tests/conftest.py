"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
(and the small ``odd`` folder of dirty rows) comes from the environment
variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """Path of one table folder below ``TEST_DATA_DIR``."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="freightflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("freightflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    # Jobs write hand-off files below the shared folder; tests supply one
    # only when the session has none.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "shared"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="freightflow-test-")
