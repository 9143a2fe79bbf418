"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    """Plain Python values: numbers as float, lists as tuples, missing as None."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        if v.ndim == 0:
            return _norm(v.item())
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _sort_key(row):
    def k(x):
        if isinstance(x, float):
            return (1, repr(x) if x.is_integer() else f"{x:.5g}")
        if isinstance(x, tuple):
            return (2, repr(tuple(k(y) for y in x)))
        return (0 if x is None else 3, repr(x))
    return tuple(k(x) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def assert_same(spark_df, duck_pdf: pd.DataFrame, rel: float = 1e-6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    a, b = rows_of(got), rows_of(duck_pdf)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y, rel), (x, y)
