"""Skew reduction: shift to positive, natural log, Box-Cox with one fitted power.

Fitting collects a handful of numbers per column (minimum, skewness, geometric mean,
one variance per candidate power), each batch of columns in one aggregate; applying
is a plain projection with those numbers as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import qcol
from sparkscrub.functions.columns import is_floating

# Candidate Box-Cox powers: -2 to 5 in steps of 0.25.
BOXCOX_GRID = tuple(-2.0 + 0.25 * i for i in range(29))


def observed(df: DataFrame, name: str) -> Column:
    """The column as double with NaN read as NULL."""
    dt = df.schema[name].dataType
    d = qcol(name).cast("double")
    return F.nanvl(d, F.lit(None).cast("double")) if is_floating(dt) else d


def shift_for(minimum: float | None) -> float:
    """abs(min) + 0.01 when the minimum is zero or below, else nothing."""
    if minimum is None or minimum > 0:
        return 0.0
    return abs(minimum) + 0.01


def one_row(df: DataFrame, aggs: dict[str, Column]) -> dict:
    if not aggs:
        return {}
    row = df.agg(*[c.alias(k) for k, c in aggs.items()]).collect()[0]
    return row.asDict()


def minimums(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    r = one_row(df, {f"m{i}": F.min(observed(df, c)) for i, c in enumerate(columns)})
    return {c: r[f"m{i}"] for i, c in enumerate(columns)}


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Mean, minimum, skewness, observed count and a least distinct count (at most 256) per column.

    The least distinct count is the number of different hashes from 0 to 255, kept as bits of four numbers.
    """
    x = F.col("x")
    place = F.pmod(F.xxhash64(F.when(x == 0, F.lit(0.0)).otherwise(x)), F.lit(256)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)
    seen = [F.bit_count(F.bit_or(F.when(x.isNotNull() & place.between(64 * i, 64 * i + 63), bit))) for i in range(4)]
    return _per_column(df, columns, {
        "mean": F.avg(x), "min": F.min(x), "skewness": F.skewness(x), "count": F.count(x),
        "least_distinct": sum((F.coalesce(s, F.lit(0)) for s in seen), F.lit(0)),
    })


def exact_distinct(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    x = F.col("x")
    r = _per_column(df, columns, {"d": F.count_distinct(F.when(x == 0, F.lit(0.0)).otherwise(x))})
    return {c: r[c]["d"] for c in columns}


def log_value(x: Column, shift: float = 0.0, floor: float | None = None, digits: int = 3) -> Column:
    """round(ln(x + shift), digits); values at or below zero give NULL unless a floor raises them."""
    y = x + F.lit(shift) if shift else x
    if floor is not None:
        y = F.when(y <= 0, F.lit(floor)).otherwise(y)
    return F.round(F.ln(y), digits)


def boxcox_value(x: Column, lam: float, shift: float = 0.0, floor: float | None = None, digits: int = 2) -> Column:
    """round((y^lam - 1) / lam, digits) with y = x + shift; ln y when lam is 0."""
    y = x + F.lit(shift) if shift else x
    if floor is not None:
        y = F.when(y <= 0, F.lit(floor)).otherwise(y)
    y = F.when(y > 0, y)
    v = F.ln(y) if lam == 0 else (F.pow(y, F.lit(lam)) - 1) / F.lit(lam)
    return F.round(v, digits)


def _stacked_doubles(df: DataFrame, columns: Sequence[str], shifts: dict[str, float] | None = None,
                     units: dict[str, float] | None = None) -> DataFrame:
    """(column_name, x) rows: each column's observed values as double, shifted and then divided by a unit if asked."""
    shifted = {c: observed(df, c) + F.lit((shifts or {}).get(c, 0.0)) for c in columns}
    rows = [F.struct(F.lit(c).alias("column_name"), (x / F.lit(units[c]) if units else x).alias("x")) for c, x in shifted.items()]
    return df.select(F.inline(F.array(*rows)))


def _per_column(df: DataFrame, columns: Sequence[str], aggs: dict[str, Column], shifts: dict[str, float] | None = None,
                units: dict[str, float] | None = None) -> dict[str, dict]:
    """Aggregates of each column's observed values, one expression per aggregate for all columns."""
    if not columns:
        return {}
    rows = _stacked_doubles(df, columns, shifts, units).groupBy("column_name").agg(*[c.alias(k) for k, c in aggs.items()]).collect()
    out = {c: {k: None for k in aggs} for c in columns}
    out.update({r["column_name"]: {k: r[k] for k in aggs} for r in rows})
    return out


def boxcox_lambdas(df: DataFrame, shifts: dict[str, float]) -> dict[str, float | None]:
    """Maximum-likelihood Box-Cox power per column over :data:`BOXCOX_GRID`.

    With y the shifted values and g their geometric mean, the chosen power minimises
    the population variance of (y^lam - 1) / (lam * g^(lam - 1)) (g * ln y for 0);
    ties take the smaller power. Two aggregates over the stacked columns: geometric
    means, then the variances of (y / g)^lam for every candidate power. Those of the
    formula follow from them, as its other terms are the same for a whole column.
    """
    cols = list(shifts)
    if not cols:
        return {}
    y = F.when(F.col("x") > 0, F.col("x"))
    logs = _per_column(df, cols, {"lg": F.avg(F.ln(y))}, shifts)
    geo = {c: (None if logs[c]["lg"] is None else math.exp(logs[c]["lg"])) for c in cols}
    known = [c for c in cols if geo[c] is not None]
    out: dict[str, float | None] = {c: None for c in cols}
    if not known:
        return out
    aggs = {f"v{j}": F.var_pop(F.pow(y, F.lit(lam)) if lam else F.ln(y)) for j, lam in enumerate(BOXCOX_GRID)}
    r = _per_column(df, known, aggs, shifts, geo)
    for c in known:
        best = None
        for j, lam in enumerate(BOXCOX_GRID):
            v = r[c][f"v{j}"]
            if v is None or math.isnan(v):
                continue
            v /= (lam or 1.0) ** 2
            if best is None or v < best[0]:
                best = (v, lam)
        out[c] = None if best is None else best[1]
    return out


def skew_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Minimum, population skewness and observed count per column, in one aggregate."""
    x = F.col("x")
    r = _per_column(df, columns, {"min": F.min(x), "skewness": F.when(F.stddev_pop(x) > 0, F.skewness(x)), "count": F.count(x)})
    return {c: r[c] for c in columns}


def fit_skew(df: DataFrame, columns: Sequence[str], threshold: float = 0.7) -> dict[str, dict]:
    """Per column: method ('log', 'boxcox' or 'none'), shift, power and floor, all frozen."""
    moments = skew_moments(df, columns)
    plan: dict[str, dict] = {}
    for c, m in moments.items():
        s = m["skewness"]
        shift = shift_for(m["min"])
        floor = None if m["min"] is None else m["min"] + shift
        if s is not None and s > threshold:
            plan[c] = {"method": "log", "shift": shift, "floor": floor, "lambda": None, "skewness": s}
        elif s is not None and s < -threshold:
            plan[c] = {"method": "boxcox", "shift": shift, "floor": floor, "lambda": None, "skewness": s}
        else:
            plan[c] = {"method": "none", "shift": 0.0, "floor": None, "lambda": None, "skewness": s}
    lams = boxcox_lambdas(df, {c: p["shift"] for c, p in plan.items() if p["method"] == "boxcox"})
    for c, lam in lams.items():
        plan[c]["lambda"] = lam
        if lam is None:
            plan[c]["method"] = "none"
    return plan


def skew_expression(x: Column, step: dict) -> Column:
    if step["method"] == "log":
        return log_value(x, step["shift"], step.get("floor"))
    if step["method"] == "boxcox":
        return boxcox_value(x, step["lambda"], step["shift"], step.get("floor"))
    return x


def _apply(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else qcol(c) for c in df.columns])


def shift_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast to double and, where the minimum is zero or below, add abs(min) + 0.01."""
    mins = minimums(df, columns)
    return _apply(df, {c: observed(df, c) + F.lit(shift_for(mins[c])) for c in columns})


def log_transform(df: DataFrame, columns: Sequence[str], digits: int = 3) -> DataFrame:
    """Natural log rounded to ``digits`` places; NULL and values at or below zero give NULL."""
    return _apply(df, {c: log_value(observed(df, c), digits=digits) for c in columns})


def boxcox_transform(df: DataFrame, column: str, lambda_column: str | None = None) -> DataFrame:
    """Shift if needed, fit one Box-Cox power on the grid and apply it, rounded to 2 places."""
    shift = shift_for(minimums(df, [column])[column])
    lam = boxcox_lambdas(df, {column: shift})[column]
    value = boxcox_value(observed(df, column), lam, shift) if lam is not None else F.lit(None).cast("double")
    out = _apply(df, {column: value})
    if lambda_column:
        out = out.withColumn(lambda_column, F.lit(lam).cast("double"))
    return out


def reduce_skew(df: DataFrame, columns: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Log for skewness above ``threshold``, Box-Cox below minus ``threshold``, else unchanged."""
    plan = fit_skew(df, columns, threshold)
    return _apply(df, {c: skew_expression(observed(df, c), plan[c]) for c in columns})
