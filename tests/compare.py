"""Order-insensitive comparison of result rows for the tests.

Rows come from Spark ``collect()`` or DuckDB ``fetchall()``; NULL stays None
and NaN stays NaN, so the two are never confused.
"""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(r):
    return tuple((0, "") if x is None else (1, f"{x:.4f}") if isinstance(x, float) else (1, str(x)) for x in r)


def assert_same_rows(got: list, want: list) -> None:
    a = sorted((norm(tuple(r)) for r in got), key=_sort_key)
    b = sorted((norm(tuple(r)) for r in want), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
