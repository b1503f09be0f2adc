"""Shared fixtures: a local Spark session and DuckDB views of the tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from vecforge.session import build_session

TABLES = [
    "source_records", "source_changes", "record_batches", "stored_vectors", "vector_exports",
    "error_files", "column_rules", "documents", "benchmark", "embeddings", "conversations",
    "events", "customer", "orders", "part", "lineitem",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[8]",
        app="vecforge-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
        },
    )
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="vecforge-test-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()
