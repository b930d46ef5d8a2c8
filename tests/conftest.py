"""Shared fixtures: one local Spark session and the stored test tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("larder-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
        session.conf.set("spark.checkpoint.dir", scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(data_dir(), "sf0.01")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        import datetime as dt

        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytes):
        return (3, v.decode("utf-8", "replace"))
    return (4, v)


def normalise(rows) -> list[tuple]:
    """Rows as sortable tuples: NULLs, NaN, floats and UTC times made comparable."""
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("inventory_feed", "product_seed", "product_versions", "retail_lines", "warehouse_list"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, sql: str, folder: str, drop: tuple[str, ...] = ()) -> None:
    """The DataFrame holds exactly the rows of the reference SQL, in any order."""
    cols, expected = duckdb_rows(sql, folder)
    keep = [c for c in df.columns if c not in drop]
    assert keep == [c for c in cols if c not in drop], (keep, cols)
    idx = [cols.index(c) for c in keep]
    actual = normalise(df.select(*keep).collect())
    wanted = normalise([tuple(r[i] for i in idx) for r in expected])
    assert len(actual) == len(wanted)
    assert actual == wanted
