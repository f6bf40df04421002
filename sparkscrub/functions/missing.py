"""Missing values: SQL NULL, floating NaN, or a missing-value token in text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkscrub.functions.columns import is_floating, is_string

# Text that means "no value" once trimmed and lower-cased. 'NA' can be real data
# (a country code, say), so callers may pass their own list.
DEFAULT_MISSING_TOKENS = ("null", "none", "n/a", "na", "nan", "nans")


def is_missing(c: Column, dtype: T.DataType, tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> Column:
    """True when the cell is missing. Tokens apply to text, NaN to floating types, NULL to all.

    The result is never NULL, so it can be counted with ``count_if``.
    """
    if is_string(dtype):
        if not tokens:
            return c.isNull()
        words, text = [t.lower() for t in tokens], F.trim(c)
        # Lower case is never shorter, so most texts are too long for any token and need no lower-casing.
        return c.isNull() | ((F.length(text) <= max(map(len, words))) & F.lower(text).isin(*words))
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_if_missing(c: Column, dtype: T.DataType, tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> Column:
    """The cell, or NULL where it is missing. Idempotent."""
    if is_string(dtype) or is_floating(dtype):
        return F.when(~is_missing(c, dtype, tokens), c)
    return c
