"""Date and time operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import date_part_columns, format_datetime, parse_datetime_named, qcol
from sparkscrub.functions.columns import is_string, is_temporal
from sparkscrub.functions.dates import DATE_PART_SUFFIXES


def _check_free(df: DataFrame, names: Sequence[str]) -> None:
    clash = [n for n in names if n in df.columns]
    if clash:
        raise ValueError(f"derived columns already exist: {clash}")


def normalize_datetimes(df: DataFrame, columns: Sequence[str], suffix: str = "_new") -> DataFrame:
    """Add ``<c>_new`` with mixed-format dates rewritten as 'yyyy-MM-dd HH:mm:ss'.

    Text that does not parse is copied unchanged; NULL stays NULL.
    """
    _check_free(df, [f"{c}{suffix}" for c in columns])
    new = [F.coalesce(format_datetime(parse_datetime_named(c)), qcol(c).cast("string")).alias(f"{c}{suffix}") for c in columns]
    return df.select(*[qcol(c) for c in df.columns], *new)


def split_datetime(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each date column with seven integer parts ``<c>_year`` ... ``<c>_seconds``.

    Text is parsed first (unparseable text gives seven NULLs); temporal columns are used
    as they are. The parse runs in its own projection, so the seven parts share it.
    """
    cols = list(columns)
    if not cols:
        return df
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    _check_free(df, [f"{c}_{s}" for c in cols for s in DATE_PART_SUFFIXES])
    hidden = {c: f"__ts_{i}" for i, c in enumerate(cols)}
    parsed = df.select("*", *[
        (qcol(c) if is_temporal(types[c]) else parse_datetime_named(c)).alias(hidden[c]) for c in cols
    ])
    out = []
    for c in df.columns:
        if c in hidden:
            out += date_part_columns(F.col(hidden[c]), c)
        else:
            out.append(qcol(c))
    return parsed.select(*out)


def split_timestamps(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The same seven parts for columns already typed as date or timestamp (all by default)."""
    cols = [f.name for f in df.schema.fields if is_temporal(f.dataType)] if columns is None else list(columns)
    return split_datetime(df, cols)
