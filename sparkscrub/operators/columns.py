"""Projections and casts: drop, reorder, missing tokens, numbers stored as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import DEFAULT_MISSING_TOKENS, clean_number, null_if_missing, parse_number, qcol
from sparkscrub.functions.columns import is_integral, is_string
from sparkscrub.operators.profile import constant_flags, profile_constant, profile_missing


def _require(df: DataFrame, columns: Sequence[str]) -> None:
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove named columns; naming a column that does not exist is an error."""
    _require(df, columns)
    drop = set(columns)
    return df.select(*[qcol(c) for c in df.columns if c not in drop])


def reorder_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only the listed columns, in the listed order."""
    _require(df, columns)
    return df.select(*[qcol(c) for c in columns])


def flagged_names(profile: DataFrame) -> list[str]:
    """Names of flagged columns; a profile has one row per column, so this is small."""
    return [r["column_name"] for r in profile.where("flagged").select("column_name").collect()]


def drop_sparse_columns(df: DataFrame, threshold: float = 80.0, columns: Sequence[str] | None = None,
                        tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Detect columns at least ``threshold`` percent missing and remove them."""
    return drop_columns(df, flagged_names(profile_missing(df, threshold, columns, tokens)))


def drop_constant_columns(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = False) -> DataFrame:
    """Detect columns with exactly one distinct non-NULL value and remove them.

    By default the test is ``min = max`` over non-NULL values, which gives the same
    verdicts as an exact distinct count without shuffling distinct values.
    """
    flags = profile_constant(df, columns) if exact else constant_flags(df, columns)
    return drop_columns(df, flagged_names(flags))


def normalize_missing(df: DataFrame, columns: Sequence[str] | None = None,
                      tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Missing-value tokens in text and NaN in floating columns become NULL; all else is kept."""
    chosen = set(df.columns if columns is None else columns)
    return df.select(*[
        null_if_missing(qcol(f.name), f.dataType, tokens).alias(f.name) if f.name in chosen else qcol(f.name)
        for f in df.schema.fields
    ])


def _replace(df: DataFrame, new: dict[str, object]) -> DataFrame:
    return df.select(*[new[c].alias(c) if c in new else qcol(c) for c in df.columns])


def cast_numeric_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast text holding plain numbers to double, as it stands; anything else becomes NULL.

    Without ``columns``, the text columns that hold numbers by the three-way rule over
    the whole table are found first (one aggregate) and cast.
    """
    if columns is None:
        from sparkscrub.operators.profile import detect_numeric_strings

        columns = flagged_names(detect_numeric_strings(df))
    _require(df, columns)
    return _replace(df, {c: parse_number(qcol(c)) for c in columns})


def clean_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip currency signs, separators and spaces (keeping signs), then cast to double."""
    _require(df, columns)
    return _replace(df, {c: clean_number(qcol(c)) for c in columns})


def widen_integers(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast every integer column except ``keep`` to double, ahead of mean imputation."""
    skip = set(keep)
    return _replace(df, {f.name: qcol(f.name).cast("double") for f in df.schema.fields
                         if is_integral(f.dataType) and f.name not in skip})


def prepare_label(df: DataFrame, label: str, key: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Cast the learning target to double (trimmed plain numbers only) and list the features.

    Returns the table with the label cast in place and the feature columns in table
    order: every column but the label and the ``key`` columns.
    """
    _require(df, [label, *key])
    skip = {label, *key}
    features = [c for c in df.columns if c not in skip]
    return _replace(df, {label: parse_number(F.trim(qcol(label).cast("string")))}), features
