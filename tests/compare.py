"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def as_multiset(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()], names


def _coarse(row):
    # floats rounded to 8 significant digits only to line rows up for pairing
    return tuple(
        (0, float(f"{v:.8g}")) if isinstance(v, float) else (1, str(v)) if v is not None else (2, "")
        for v in row
    )


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        # distributed sums add in no fixed order, so the last bits may differ
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return x == y


def assert_same(actual, expected, columns):
    a, e = as_multiset(actual, columns), as_multiset(expected, columns)
    extra, missing = a - e, e - a
    if extra or missing:
        xs = sorted(extra.elements(), key=_coarse)
        ys = sorted(missing.elements(), key=_coarse)
        paired = len(xs) == len(ys) and all(
            all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(xs, ys)
        )
        assert paired, (
            f"{sum(extra.values())} extra, {sum(missing.values())} missing; "
            f"e.g. extra={xs[:2]} missing={ys[:2]}"
        )
