"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np


def _canon(v, digits: int = 6):
    """A sortable, comparable form of one value."""
    if v is None:
        return (0, "")
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if math.isnan(f):
            return (1, "nan")
        return (2, round(f, digits))
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, (bool, np.bool_)):
        return (3, bool(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if hasattr(v, "to_pydatetime"):
        return (4, v.to_pydatetime().isoformat())
    if isinstance(v, (list, tuple, np.ndarray)):
        return (5, tuple(_canon(x, digits) for x in v))
    if isinstance(v, dict):
        return (6, tuple(sorted((k, _canon(x, digits)) for k, x in v.items())))
    return (7, str(v))


def _close(a, b, tol: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == 5:
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def rows_of(records: list, columns: list[str]) -> list[tuple]:
    return [tuple(_canon(r[c]) for c in columns) for r in records]


def compare(left: list[dict], right: list[dict], columns: list[str], tol: float = 1e-6) -> str | None:
    """None when the two row multisets agree within ``tol``; else a short description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} != {len(right)}"
    a = sorted(rows_of(left, columns))
    b = sorted(rows_of(right, columns))
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            return f"row {i} differs: {x} != {y}"
    return None
