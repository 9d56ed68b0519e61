"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or (hasattr(v, "__float__") and not isinstance(v, str)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _exact_part(row):
    return tuple(("float",) if isinstance(v, float) else repr(v) for v in row)


def _close(a, b, rel):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) or math.isnan(y):
                if not (math.isnan(x) and math.isnan(y)):
                    return False
            elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, rel=1e-9):
    """Rows equal as multisets; floats compared with a relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    pool = defaultdict(list)
    for r in e:
        pool[_exact_part(r)].append(r)
    missing = []
    for r in a:
        candidates = pool.get(_exact_part(r), [])
        for i, c in enumerate(candidates):
            if len(c) == len(r) and _close(r, c, rel):
                candidates.pop(i)
                break
        else:
            missing.append(r)
    left = [r for rows in pool.values() for r in rows]
    if missing or left or len(a) != len(e):
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected\nonly in actual: {missing[:5]}\n"
            f"only in expected: {left[:5]}"
        )
