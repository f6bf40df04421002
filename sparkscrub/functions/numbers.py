"""Numbers stored as text."""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign and exponent. A guard is needed
# because Spark's cast alone accepts text such as '12F' or ' 12 '.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Everything but ASCII letters, digits, '.', '+' and '-' is stripped before
# parsing dirty numbers: currency signs, thousands separators, '%' and spaces. Java looks up
# listed characters in one table, but tests ranges such as a-z one after the other.
_STRIP_PATTERN = f"[^{ascii_letters}{digits}.+-]"

# NUMBER_PATTERN with characters to strip at any place. Nothing is tried twice, so long prose fails at its first letter.
_GAP = _STRIP_PATTERN + "*+"
_DIGITS = rf"(?:\d{_GAP})"
_SIGN = rf"(?:[+-]{_GAP})?+"
DIRTY_NUMBER_PATTERN = (rf"^{_GAP}{_SIGN}(?:{_DIGITS}++(?:\.{_GAP})?+{_DIGITS}*+|\.{_GAP}{_DIGITS}++)"
                        rf"(?:[eE]{_GAP}{_SIGN}{_DIGITS}++)?+$")


def parse_number(c: Column) -> Column:
    """The text as a double when it is a plain number as it stands, else NULL."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def clean_number(c: Column) -> Column:
    """Strip symbols, keep signs, then parse: '$1,250.50' gives 1250.5, '-5' gives -5.0.

    Letters survive the strip and a number holds no letter but an exponent's 'e'. The text is
    tested as it stands, so only numbers are rewritten, and once.
    """
    text = c.cast("string")
    return F.when(text.rlike(DIRTY_NUMBER_PATTERN), F.regexp_replace(text, _STRIP_PATTERN, "").try_cast("double"))
