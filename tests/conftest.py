"""Shared fixtures: one local Spark session, the test table folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pedalflow.session import local_session

TABLES = ["strategic_counts", "cycleway_counts", "count_lines", "sites", "listing", "network_lengths",
          "zones", "road_segments", "scheme_openings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def table_dir(name: str) -> str:
    """Folder of one table set: sf0.001, sf0.01, sf0.1, or the odd copy beside them."""
    return f"{data_root()}/{name}"


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="pedalflow-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(cores=4, memory="6g", extra={
        "spark.pedalflow.lake.dir": f"{scratch}/lake",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
