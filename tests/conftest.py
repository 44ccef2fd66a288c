"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from bracketry.session import build_session

TABLES = ["regular_compact", "regular_detailed", "tourney_compact", "ordinal_ranks", "teams",
          "matchup_requests"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bracketry-tests-")
    session = build_session(
        "local[8]", app_name="bracketry-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="bracketry-case-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def assert_same_rows(actual, expected, tol: float = 1.5e-6):
    """Multiset equality of row tuples, doubles compared within ``tol``."""
    def key(r):
        return tuple((round(v, 4) if isinstance(v, float) else v) for v in r)

    a = sorted((tuple(r) for r in actual), key=lambda r: repr(key(r)))
    b = sorted((tuple(r) for r in expected), key=lambda r: repr(key(r)))
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None, (ra, rb)
                assert abs(va - vb) <= tol, (ra, rb)
            else:
                assert va == vb, (ra, rb)
