"""Comparing query results as multisets, with tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def normalise(rows, places: int = 6) -> list:
    """Rows with values made comparable, in a stable order (floats rounded for
    ordering only)."""
    out = [tuple(_norm(v, 12) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(tuple(_norm(v, places - 2) for v in r)))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, places: int = 6, context: str = "") -> None:
    a, e = normalise(actual, places), normalise(expected, places)
    tol = 10.0 ** -places
    if len(a) != len(e) or not all(_close(x, y, tol) for x, y in zip(a, e)):
        missing = [r for r in e if not any(_close(r, x, tol) for x in a)][:5]
        extra = [r for r in a if not any(_close(r, x, tol) for x in e)][:5]
        raise AssertionError(f"{context}: {len(a)} rows vs {len(e)} expected\n"
                             f"missing: {missing}\nextra: {extra}")
