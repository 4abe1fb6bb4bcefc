"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v).normalize())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, columns=None, float_tol: float = 1e-6):
    """Same multiset of rows, numbers compared by value (2.5 equals 2.5000)."""
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    if a == b:
        return
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    raise AssertionError(
        f"rows differ ({sum(a.values())} vs {sum(b.values())}); columns {columns}\n"
        f"only in spark: {only_a}\nonly in duckdb: {only_b}")
