"""Web addresses reduced to a host-and-keywords grouping key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scheme followed by at least one host character or percent escape. Unanchored and
# case-sensitive, so 'HTTPS://' is not a match; Java's \w is ASCII-only.
URL_PATTERN = r"https?://([-\w.]|%[0-9a-fA-F]{2})"

# Keywords: runs of Unicode letters, digits, '_', ':' and apostrophes.
_TOKEN_PATTERN = r"[\p{L}\p{N}_:']+"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark's built-in English stop-word list (181 function words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def clean_url(c: Column, base_url: str | None = None, stop_words: Sequence[str] | None = None) -> Column:
    """'HTTPS://Shop.Example.com/the/Blue-shoes/blue?ref=A#top' gives 'shop.example.com/blue/shoes/ref/top'.

    Lower-case and trim; the host is ``base_url`` if given, else the authority after a
    scheme, else the text before the first '/'. Every 'https://', 'http://' and every
    occurrence of the host are deleted; the remaining keyword tokens are kept once each
    in order of first appearance, stop words dropped, and joined to the host with '/'.
    The result is a grouping key, not a working address. NULL stays NULL.
    """
    s = F.lower(F.trim(c.cast("string")))
    if base_url is not None:
        host = F.lit(base_url.lower().strip())
    else:
        host = F.when(
            s.rlike("^[a-z]+://"), F.regexp_extract(s, r"^[a-z]+://([^/?#]*)", 1)
        ).otherwise(F.regexp_extract(s, r"^([^/]*)", 1))
    rest = F.replace(F.replace(F.replace(s, F.lit("https://"), F.lit("")), F.lit("http://"), F.lit("")), host, F.lit(""))
    tokens = F.regexp_extract_all(rest, F.lit(_TOKEN_PATTERN), F.lit(0))
    words = list(english_stop_words() if stop_words is None else stop_words)
    # A long IN list becomes a hash set built once per task, not once per row.
    kept = F.filter(F.array_distinct(tokens), lambda t: ~t.isin(*words)) if words else F.array_distinct(tokens)
    return F.when(s.isNotNull(), F.concat_ws("/", host, kept))
