"""Comparing a Spark result with reference rows, order-free, doubles within tolerance."""

from __future__ import annotations

import math
from collections import Counter


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, digits)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(b))
    if hasattr(a, "tzinfo") or hasattr(b, "tzinfo"):
        return _norm(a, 0) == _norm(b, 0)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], key: int | None = None,
                     rel: float = 1e-6) -> None:
    """Same multiset of rows; float fields compared within ``rel`` of max(1, |x|).

    With ``key`` (the number of leading key columns) rows are matched by key,
    otherwise by their values with floats rounded.
    """
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if key is None:
        ca = Counter(tuple(_norm(v, 5) for v in r) for r in actual)
        ce = Counter(tuple(_norm(v, 5) for v in r) for r in expected)
        if ca == ce:
            return
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(f"missing {missing}\nunexpected {extra}")
    by_key = {tuple(_norm(v, 9) for v in r[:key]): r for r in expected}
    assert len(by_key) == len(expected), "expected rows repeat a key"
    for row in actual:
        k = tuple(_norm(v, 9) for v in row[:key])
        assert k in by_key, f"unexpected key {k}"
        want = by_key[k]
        for a, b in zip(row, want):
            assert _close(a, b, rel), f"row {row} differs from {want}"
