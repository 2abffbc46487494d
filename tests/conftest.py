"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from coursepulse.session import local_session

TABLES = ["user_logs", "departments", "log_csv_lines", "department_csv_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="coursepulse-tests")
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    """Folder of the small-scale tables used by most tests."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """A small copy of the tables with extra NULLs, repeated rows and repeated keys, if present."""
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    candidate = os.path.join(data_root(), "odd")
    for p in (candidate, path):
        if os.path.isdir(p):
            return p
    pytest.skip("no odd copy of the tables next to TEST_DATA_DIR")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(rows) -> list[tuple]:
    """Order-free comparable form: floats to 6 places, lists to tuples, naive UTC timestamps."""
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, float):
                x = round(x, 6)
            elif isinstance(x, list):
                x = tuple(x)
            elif hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
                x = x.replace(tzinfo=None)
            vals.append(x)
        out.append(tuple(vals))
    return sorted(out, key=repr)
