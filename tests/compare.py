"""Order-free comparison of query results, with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.3g}"))
        else:
            out.append((0, repr(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _close(b, a)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def mismatches(got, want, limit: int = 5):
    """Rows only in ``got`` and rows only in ``want``, after pairing close rows.

    Rows are first paired on values rounded to six places; the rest are paired on their
    unrounded values, so two values either side of a rounding boundary still match.
    """
    from collections import defaultdict

    by_key = defaultdict(list)
    for r in _rows(want):
        by_key[_rounded(r)].append(r)
    left = []
    for r in _rows(got):
        bucket = by_key.get(_rounded(r))
        if bucket:
            bucket.pop()
        else:
            left.append(r)
    right = sorted((r for rows in by_key.values() for r in rows), key=_key)
    unmatched_left = []
    for a in left:
        hit = next((i for i, b in enumerate(right) if _close(a, b)), None)
        if hit is None:
            unmatched_left.append(a)
        else:
            right.pop(hit)
    return (unmatched_left[:limit], right[:limit]) if unmatched_left or right else []


def same(got, want) -> bool:
    return not mismatches(got, want)


def diff(got, want) -> str:
    m = mismatches(got, want)
    return f"{len(got)} rows vs {len(want)}; only in job: {m[0] if m else []}; only in SQL: {m[1] if m else []}"
