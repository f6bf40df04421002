"""Pure column expressions: every cleaning rule of the library is written here once.

Each function takes and returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the rules stay inside whole-stage code generation and never cross
into Python per row.
"""

from sparkscrub.functions.columns import qcol, is_string, is_floating, is_numeric, is_temporal
from sparkscrub.functions.missing import DEFAULT_MISSING_TOKENS, is_missing, null_if_missing
from sparkscrub.functions.numbers import NUMBER_PATTERN, parse_number, clean_number
from sparkscrub.functions.text import normalize_id, normalize_text, squeeze_repeats
from sparkscrub.functions.urls import URL_PATTERN, clean_url, english_stop_words
from sparkscrub.functions.dates import DATE_PATTERN, parse_datetime, parse_datetime_named, format_datetime, date_part_columns

__all__ = [
    "qcol", "is_string", "is_floating", "is_numeric", "is_temporal",
    "DEFAULT_MISSING_TOKENS", "is_missing", "null_if_missing",
    "NUMBER_PATTERN", "parse_number", "clean_number",
    "normalize_id", "normalize_text", "squeeze_repeats",
    "URL_PATTERN", "clean_url", "english_stop_words",
    "DATE_PATTERN", "parse_datetime", "parse_datetime_named", "format_datetime", "date_part_columns",
]
