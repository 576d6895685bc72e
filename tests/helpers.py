"""Comparison helpers for test results."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(value):
    """A hashable, order-free comparable form of one result value."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return norm(value.tolist())
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((norm(tuple(r)) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((norm(tuple(r)) for r in rel.fetchall()), key=_key)
