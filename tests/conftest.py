"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from playlog.session import build_session


def data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="playlog-tests-")
    session = build_session(
        "local[4]",
        app_name="playlog-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Map of table-set name to folder: sf0.001, sf0.01 and, when present, the
    small set with nulls, repeated rows and repeated keys ("odd")."""
    root = data_dir()
    found = {name: str(root / name) for name in ("sf0.001", "sf0.01", "odd") if (root / name).exists()}
    return found


@pytest.fixture()
def tmp_out(tmp_path):
    return str(tmp_path)
