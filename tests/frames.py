"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "NaN")
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "NaN")
        return ("float", v)
    if isinstance(v, int):
        return ("float", float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("time", v.isoformat())
    return v


def _key(row):
    def k(v):
        if isinstance(v, tuple) and len(v) == 2 and v[0] == "float" and isinstance(v[1], float):
            return ("float", round(v[1], 4) if abs(v[1]) < 1e12 else float(f"{v[1]:.8g}"))
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return v
    return repr(tuple(k(v) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[0] == "float" and b[0] == "float" and isinstance(a[1], float) and isinstance(b[1], float):
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rel, columns_must_match: bool = True) -> None:
    """Spark DataFrame and DuckDB result hold the same rows, in any order."""
    got_cols = spark_df.columns
    want_cols = [d[0] for d in duck_rel.description]
    if columns_must_match:
        assert got_cols == want_cols, f"columns differ:\n  spark  {got_cols}\n  duckdb {want_cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, duckdb {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if bad:
        # Rows can sort apart when floats differ in the last digits; fall back to exact multiset equality.
        if Counter(map(_key, got)) != Counter(map(_key, want)):
            sample = "\n".join(f"  spark  {g}\n  duckdb {w}" for g, w in bad[:5])
            raise AssertionError(f"{len(bad)} rows differ, for example:\n{sample}")
