"""Identifier and free-text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_id(c: Column) -> Column:
    """Lower-case and keep only ASCII letters and digits, so 'OF-1234' and ' of 1234 ' agree."""
    return F.regexp_replace(F.lower(c.cast("string")), "[^a-z0-9]", "")


def normalize_text(c: Column) -> Column:
    """Lower-case, trim spaces, then turn each character outside a-z and 0-9 into one space."""
    return F.regexp_replace(F.trim(F.lower(c)), "[^a-z0-9]", " ")


def squeeze_repeats(c: Column) -> Column:
    """Shorten runs of three or more equal letters a-z to two; digits are left alone."""
    return F.regexp_replace(c, r"([a-z])\1{2,}", "$1$1")
