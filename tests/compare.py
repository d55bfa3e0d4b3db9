"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every Parquet table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalize(value):
    """A comparable, hashable form of a cell from either engine."""
    if value is None:
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (np.floating,)):
        return float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value.asDict().values())
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """The Spark result equals the SQL result as a multiset, columns by name, floats within tolerance."""
    columns, expected = duckdb_rows(sql, data_dir)
    assert list(spark_df.columns) == columns, f"columns differ: {spark_df.columns} vs {columns}"
    got = sorted((tuple(normalize(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(normalize(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_tol), f"row {g} differs from {w}"
