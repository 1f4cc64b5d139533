"""Shared fixtures: one local Spark session, DuckDB views over a dataset folder.

The folder holding the sf0.001, sf0.01 and sf0.1 datasets comes from the
TEST_DATA_DIR environment variable, which must be set.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from isobar.session import build_session

TABLES = [
    "observations", "observer_readings", "feed_files", "geocode_responses", "gazetteer",
    "weather_codes", "compass_points", "region_countries",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    """Path of a dataset folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        extra={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="isobar-checkpoints-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
