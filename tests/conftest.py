"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets (and ``odd``, a small
copy with nulls and repeated rows and keys) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from termweave.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=4, app="termweave-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def table_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``table_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples of strings, nulls spelled out, for order-free comparison."""
    out = []
    for r in rows:
        out.append(tuple("<null>" if (v is None or (isinstance(v, float) and v != v)) else str(v) for v in r))
    return sorted(out)
