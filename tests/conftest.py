"""Shared fixtures: one local Spark session, data folders and a DuckDB oracle."""

import os
import tempfile

import duckdb
import pytest

from soundstage.session import build_session

TABLES = ["track_rows", "artist_rows", "csv_files"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd data folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.driver.memory": "6g"}
    session = build_session("local[4]", app_name="soundstage-tests", shuffle_partitions=4, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="soundstage-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def oracle_factory():
    """Returns a DuckDB connection with the landed tables of a data folder as views."""
    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in TABLES:
                path = os.path.join(data_dir(folder), f"{t}.parquet")
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cache[folder] = con
        return cache[folder]

    return connect
