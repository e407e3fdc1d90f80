"""Shared fixtures: one local Spark session and DuckDB over the test tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("terracarbon-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("terracarbon.output.dir", str(tmp_path_factory.mktemp("outputs")))
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table below ``root`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if type(v) is dt.date:
        return pd.Timestamp(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple((v is not None, str(v) if not isinstance(v, (int, float)) else float(v)) for v in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Equal multisets of rows; floats compared with a relative and absolute tolerance."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    order = [got.columns.get_loc(k) for k in key] if key else list(range(len(got.columns)))

    def sort(rows):
        return sorted(rows, key=lambda r: _sort_key(tuple(r[i] for i in order)))

    g, e = sort(_rows(got)), sort(_rows(expected))
    for rg, re_ in zip(g, e):
        for name, a, b in zip(got.columns, rg, re_):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (name, rg, re_)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (name, rg, re_)
            else:
                assert a == b, (name, rg, re_)
