"""Shared fixtures: one local Spark session, table folders and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "test_runs",
    "probe_results",
    "test_cases",
    "pipeline_runs",
    "issues",
    "issue_fields",
    "issue_links",
    "projects",
    "failure_report",
    "registry",
]


def data_dir(scale: str) -> str:
    """Folder of one set of test tables under ``TEST_DATA_DIR`` (``sf0.01``, ``odd``, ...).

    The set of odd tables (nulls, repeated rows and keys) is optional; tests that need it are
    skipped, with the reason shown, when it is not there.
    """
    root = os.environ["TEST_DATA_DIR"]
    folder = os.path.join(root, scale)
    if scale == "odd" and not os.path.isdir(folder):
        pytest.skip(f"no odd tables under {root}")
    return folder


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("testpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="testpulse-ckpt-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture()
def scratch_dir():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="testpulse-test-")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
