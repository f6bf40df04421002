"""Imputation with column statistics: mean for numbers, mode for categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import DEFAULT_MISSING_TOKENS, is_missing, qcol
from sparkscrub.operators.skew import observed, one_row


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of the observed (non-NULL, non-NaN) values of each column, in one aggregate."""
    r = one_row(df, {f"m{i}": F.avg(observed(df, c)) for i, c in enumerate(columns)})
    return {c: r[f"m{i}"] for i, c in enumerate(columns)}


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Mean, number and minimum of the observed values of each column, in one aggregate."""
    r = one_row(df, {f"{f}{i}": getattr(F, f)(observed(df, c)) for i, c in enumerate(columns) for f in ("avg", "count", "min")})
    return {c: {"mean": r[f"avg{i}"], "count": r[f"count{i}"], "min": r[f"min{i}"]} for i, c in enumerate(columns)}


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Widen to double and fill NULL and NaN with the column mean (never truncated).

    A column with no observed value stays NULL.
    """
    means = column_means(df, columns)
    fill = {c: F.coalesce(observed(df, c), F.lit(means[c]).cast("double")) for c in columns}
    return df.select(*[fill[c].alias(c) if c in fill else qcol(c) for c in df.columns])


def label_counts(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] | None = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """(column_name, label, count) for every non-missing label of the given columns.

    The columns are stacked into one (column, label) stream and counted by one
    ``groupBy``; the map-side partial aggregate collapses frequent labels before the
    shuffle, so a label holding a third of the rows costs no more than a rare one.
    ``tokens=None`` counts every non-NULL value as a label.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = []
    for c in columns:
        present = ~is_missing(qcol(c), types[c], tokens or ())
        pairs.append(F.struct(F.lit(c).alias("column_name"), F.when(present, qcol(c).cast("string")).alias("label")))
    return (df.select(F.inline(F.array(*pairs)))
            .where(F.col("label").isNotNull())
            .groupBy("column_name", "label").count())


def column_modes(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] | None = DEFAULT_MISSING_TOKENS) -> dict[str, str | None]:
    """Most frequent non-missing value of each column; ties go to the smallest text."""
    if not columns:
        return {}
    best = (label_counts(df, columns, tokens)
            .groupBy("column_name")
            .agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("label"))).alias("top"))
            .select("column_name", "top.label").collect())
    out = {c: None for c in columns}
    out.update({r["column_name"]: r["label"] for r in best})
    return out


def impute_categories(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Fill missing cells with the column's mode; a column with no value is left as it is."""
    modes = column_modes(df, columns, tokens)
    types = {f.name: f.dataType for f in df.schema.fields}
    fill = {c: F.when(is_missing(qcol(c), types[c], tokens), F.lit(modes[c])).otherwise(qcol(c))
            for c in columns if modes[c] is not None}
    return df.select(*[fill[c].alias(c) if c in fill else qcol(c) for c in df.columns])
