"""Comparison of result rows: order-insensitive, doubles within a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else v) for v in row)


def same_rows(left, right, rel=1e-9):
    """True when both row lists hold the same multiset of rows."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"width {x} / {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                if math.isnan(u) and math.isnan(w):
                    continue
                if not math.isclose(u, w, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif u != w:
                return False, f"{x} != {y}"
    return True, ""
