"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views and frame comparison."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import numpy as np
import pytest
from pyspark.sql import SparkSession

TABLES = ("filing_exports", "company_sectors", "company_aliases", "filing_pages", "filing_reports")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lobbyspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lobbyspark-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + "|".join(str(x) for x in list(v)) + "]"
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (bool, np.bool_, str)):
        return v
    if type(v) is date:  # DuckDB gives days as timestamps
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "__float__"):
        return float(v)
    return v


def assert_frames_equal(actual, expected, rel: float = 1e-9):
    """Same columns, same multiset of rows; floats equal to ``rel``."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if len(actual) == 0:
        return
    a = actual.map(_cell) if hasattr(actual, "map") else actual.applymap(_cell)
    b = expected.map(_cell) if hasattr(expected, "map") else expected.applymap(_cell)
    ka = a.assign(_k=a.astype(str).agg("|".join, axis=1)).sort_values("_k").reset_index(drop=True)
    kb = b.assign(_k=b.astype(str).agg("|".join, axis=1)).sort_values("_k").reset_index(drop=True)
    for c in a.columns:
        for x, y in zip(ka[c], kb[c]):
            x, y = _cell(x), _cell(y)
            if x is None or y is None:
                assert x is None and y is None, (c, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert abs(x - y) <= rel * max(1.0, abs(x), abs(y)), (c, x, y)
            else:
                assert x == y, (c, x, y)
