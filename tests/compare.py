"""Comparing a Spark result with a DuckDB result as multisets.

Doubles compare with a relative tolerance, NaN equals NaN, lists compare
element by element, and row order is ignored unless asked for."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(value):
    if isinstance(value, float):
        if math.isnan(value):
            return (2, 0.0)
        return (1, float(f"{value:.6g}"))
    if isinstance(value, tuple):
        return (3, tuple(_key(v) for v in value))
    if value is None:
        return (0, 0)
    return (4, str(value))


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9) -> None:
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=lambda r: tuple(_key(v) for v in r))
        e = sorted(e, key=lambda r: tuple(_key(v) for v in r))
    for i, (x, y) in enumerate(zip(a, e)):
        assert close(x, y, rel), f"row {i} differs:\n  spark:  {x}\n  duckdb: {y}"
