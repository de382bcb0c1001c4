"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalized(value):
    if value is None:
        return "<NULL>"
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return f"{value:.9g}" if abs(value) >= 1e6 else f"{round(value, 6):.6f}"
    if isinstance(value, decimal.Decimal):
        return f"{value.normalize():f}"
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def as_bag(rows) -> list[tuple]:
    return sorted(tuple(normalized(v) for v in r) for r in rows)
