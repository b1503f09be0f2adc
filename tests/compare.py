"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "NaN"
        r = round(float(v), places)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_rows(df, places: int = 5) -> Counter:
    return Counter(tuple(_norm(x, places) for x in r) for r in df.collect())


def duck_rows(con, sql: str, places: int = 5) -> Counter:
    return Counter(tuple(_norm(x, places) for x in r) for r in con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter) -> None:
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"rows differ: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected;"
        f" first missing: {list(missing)[:2]!r}; first unexpected: {list(extra)[:2]!r}"
    )
