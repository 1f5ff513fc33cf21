"""Shared fixtures: a local Spark session and the folders of the test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from orderlake.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("orderlake-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="orderlake-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's written tables."""
    return str(tmp_path)
