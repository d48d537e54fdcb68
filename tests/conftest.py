"""Shared fixtures: one local Spark session, the test tables, a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from ledgerline.session import build_session

TABLES = ("santiago_csv", "buenos_aires_jsonl", "lima_parquet", "tipo_cambio", "tipo_cambio_diario", "correcciones", "psa_history")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = build_session(
        "local[4]",
        app_name="ledgerline-tests",
        **{
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": work,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
