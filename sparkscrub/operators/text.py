"""Text operators: identifier variants, web addresses, free-text normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import clean_url, normalize_id, normalize_text, qcol, squeeze_repeats


def _add_or_replace(df: DataFrame, new: dict[str, object], suffix: str | None) -> DataFrame:
    if suffix is None:
        return df.select(*[new[c].alias(c) if c in new else qcol(c) for c in df.columns])
    for c in new:
        if f"{c}{suffix}" in df.columns:
            raise ValueError(f"column {c}{suffix} already exists")
    return df.select(*[qcol(c) for c in df.columns], *[e.alias(f"{c}{suffix}") for c, e in new.items()])


def normalize_ids(df: DataFrame, columns: Sequence[str] | None = None, suffix: str = "_new") -> DataFrame:
    """Add ``<c>_new``: lower-case ASCII letters and digits only, so ID variants compare equal.

    All columns by default. No row is removed.
    """
    cols = list(df.columns if columns is None else columns)
    return _add_or_replace(df, {c: normalize_id(qcol(c)) for c in cols}, suffix)


def clean_urls(df: DataFrame, columns: Sequence[str], base_url: str | None = None, suffix: str | None = None) -> DataFrame:
    """Reduce web addresses to a host-and-keywords grouping key, in place by default."""
    return _add_or_replace(df, {c: clean_url(qcol(c), base_url) for c in columns}, suffix)


def normalize_text_columns(df: DataFrame, columns: Sequence[str], suffix: str | None = None) -> DataFrame:
    """Lower-case, trim, and turn each character outside a-z and 0-9 into a space."""
    return _add_or_replace(df, {c: normalize_text(qcol(c)) for c in columns}, suffix)


def squeeze_repeat_columns(df: DataFrame, columns: Sequence[str], suffix: str | None = None) -> DataFrame:
    """Shorten runs of three or more equal letters to two."""
    return _add_or_replace(df, {c: squeeze_repeats(qcol(c)) for c in columns}, suffix)


def url_groups(df: DataFrame, column: str) -> DataFrame:
    """One row per cleaned URL key: rows mapping to it and distinct raw spellings."""
    key = clean_url(qcol(column))
    return (df.select(key.alias("url_key"), qcol(column).alias("raw"))
            .where(F.col("url_key").isNotNull())
            .groupBy("url_key")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("raw").alias("distinct_raw")))


def id_variant_groups(df: DataFrame, column: str, key_name: str = "key", count_name: str = "row_count") -> DataFrame:
    """One row per normalised ID: distinct raw spellings and row count. NULL IDs are left out."""
    return (df.where(qcol(column).isNotNull())
            .select(normalize_id(qcol(column)).alias(key_name), qcol(column).alias("raw"))
            .groupBy(key_name)
            .agg(F.count_distinct("raw").alias("variant_count"), F.count(F.lit(1)).alias(count_name)))
