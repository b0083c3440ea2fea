from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

from riskframe.session import build_session
from riskframe.sources import SOURCES


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="riskframe-test-")
    session = build_session(
        master="local[4]",
        app_name="riskframe-tests",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.riskframe.store.dir": os.path.join(scratch, "store"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(source_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of(df, places: int = 6):
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, places: int = 6):
    return [tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, what=""):
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        missing = list((cw - cg).elements())[:5]
        extra = list((cg - cw).elements())[:5]
        raise AssertionError(
            f"{what}: {len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
