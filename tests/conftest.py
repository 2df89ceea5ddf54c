"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``
(and ``odd``, a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from postmarket.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "postmarket-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pm-tests-"))
    yield session
    session.stop()


def _base() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(_base(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(_base(), "odd")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_base(), "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(t):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in t)


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    """The Spark result equals the DuckDB SQL result, column by column, rows in any order."""
    got_pdf = spark_df.toPandas()
    want_pdf = duck(data_dir).sql(sql).df()
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns),
                                                             list(want_pdf.columns))
    got, want = rows_of(got_pdf), rows_of(want_pdf)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for gv, wv in zip(g, w):
            if isinstance(gv, float) and isinstance(wv, float):
                assert math.isclose(gv, wv, rel_tol=1e-7, abs_tol=1e-9), (g, w)
            else:
                assert gv == wv, (g, w)
    return got
