"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def normal(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bool):
        return int(value)
    if hasattr(value, "item"):
        return normal(value.item(), digits)
    return value


def rows_of(records, columns: list[str], digits: int = 6) -> list[tuple]:
    out = [tuple(normal(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
