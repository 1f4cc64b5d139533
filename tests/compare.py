"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(values, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in row) for row in values)


def assert_same(spark_df, duck_rel, digits: int = 9, check_names: bool = True) -> None:
    """Same column names (in order) and the same multiset of rows."""
    if check_names:
        assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_rel.columns]
    got = rows_of(spark_df.collect(), digits)
    want = rows_of(duck_rel.fetchall(), digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
