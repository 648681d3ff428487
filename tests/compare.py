"""Order-insensitive comparison of Spark results with DuckDB rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    left, right = normalized(spark_rows), normalized(duck_rows)
    if left != right:
        only_left = list((left - right).elements())[:5]
        only_right = list((right - left).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(left.values())} Spark rows vs {sum(right.values())} DuckDB rows; "
            f"only in Spark {only_left}; only in DuckDB {only_right}"
        )
