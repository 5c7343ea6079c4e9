"""Comparison helpers for query results."""

from __future__ import annotations

import datetime
from decimal import Decimal


def _norm(value):
    if isinstance(value, Decimal):
        return ("d", value.normalize() if value == value else value)
    if isinstance(value, datetime.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, datetime.date):
        return ("t", datetime.datetime(value.year, value.month, value.day))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("d", Decimal(value))
    if isinstance(value, float):
        return ("f", round(value, 9))
    return ("s", value)


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def as_multiset(rows) -> list[tuple]:
    return sorted(normalise(rows), key=repr)


def assert_same_rows(actual, expected, ordered: bool = False):
    a = normalise(actual)
    e = normalise(expected)
    if not ordered:
        a, e = sorted(a, key=repr), sorted(e, key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
