"""Mixed-format date text parsed to wall-clock timestamps.

Each accepted layout has one regular expression that rewrites a match to the
canonical form ``year|month|day|hour|minute|second|am-pm``; the fields are then
validated by ``try_make_timestamp_ntz``, so impossible dates such as 02/30/2019
give NULL. Only the branch whose layout matches does any work, which keeps the
cost to a few regular-expression matches per value instead of one exception-driven
parse attempt per layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two or three groups of digits separated by '/' or '-', as dates are written.
DATE_PATTERN = r"\d+[/-]\d+[/-]\d{2,4}"

# A time of day on its own, such as 7:05, 19:26:00 or 7:26 PM: text that stripping
# separators would wrongly turn into a number.
TIME_OF_DAY = r"^\s*\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*([AaPp][Mm])?\s*$"

# Month names in calendar order; three-letter abbreviations are their prefixes.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# Optional time after a space: H:m, H:m:s, or h:m followed by AM/PM.
_TIME = r"(?: (\d{1,2}):(\d{1,2})(?::(\d{1,2})| ([AaPp][Mm]))?)?"
# ISO time: after 'T' or a space, with optional fraction and zone offset (ignored).
_ISO_TIME = (
    r"(?:(?:T| )(\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:[.,]\d+)?| ([AaPp][Mm]))?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?)?"
)

# (pattern, canonical replacement, ambiguous day/month) in the order they are tried.
# Groups are numbered as they appear; the replacement puts them in canonical order.
_LAYOUTS = (
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})" + _ISO_TIME + "$", "$1|$2|$3|$4|$5|$6|$7", False),  # yyyy-M-d, ISO
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})" + _TIME + "$", "$1|$2|$3|$4|$5|$6|$7", False),  # yyyy/M/d
    (r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})" + _TIME + "$", "$3|$1|$2|$4|$5|$6|$7", True),  # M/d/y, d/M/y
    (r"^(\d{1,2})-(\d{1,2})-(\d{4}|\d{2})" + _TIME + "$", "$3|$1|$2|$4|$5|$6|$7", True),  # M-d-y, d-M-y
    (r"^(\d{1,2}) ([A-Za-z]{3,9}) (\d{4}|\d{2})" + _TIME + "$", "$3|$2|$1|$4|$5|$6|$7", False),  # d MMM y
    (r"^([A-Za-z]{3,9}) (\d{1,2}), (\d{4}|\d{2})" + _TIME + "$", "$3|$1|$2|$4|$5|$6|$7", False),  # MMM d, y
)


# English month names and their abbreviations ('sept' too), any case.
_MONTH_WORD = r"(?i)^(jan(uary)?|feb(ruary)?|mar(ch)?|apr(il)?|may|june?|july?|aug(ust)?|sep(t|tember)?|oct(ober)?|nov(ember)?|dec(ember)?)$"
_MONTH_PREFIXES = "".join(m[:3] for m in MONTH_NAMES)


def _int(text: Column) -> Column:
    """Digits to int. Fields come from the layout patterns, so they are digits or empty;
    a guard instead of a tolerant cast avoids an exception per empty field in ANSI mode."""
    return F.when(text.rlike(r"^\d{1,9}$"), text.cast("int"))


def _month_number(text: Column) -> Column:
    """1-12 for a month number or an English month name or abbreviation, any case."""
    named = F.when(text.rlike(_MONTH_WORD), ((F.instr(F.lit(_MONTH_PREFIXES), F.lower(F.substring(text, 1, 3))) + 2) / 3).cast("int"))
    return F.coalesce(_int(text), named)


def _year(text: Column) -> Column:
    """Four-digit years as they are; two-digit years 69-99 in the 1900s, 00-68 in the 2000s."""
    y = _int(text)
    return F.when(F.length(text) == 2, F.when(y >= 69, y + 1900).otherwise(y + 2000)).otherwise(y)


def _build(parts: Column, swap: bool) -> Column:
    year = _year(F.element_at(parts, 1))
    first, second = F.element_at(parts, 2), F.element_at(parts, 3)
    # Day-first reading only happens for all-digit layouts, so no month names there.
    month, day = (_int(second), _int(first)) if swap else (_month_number(first), _int(second))
    h = F.coalesce(_int(F.element_at(parts, 4)), F.lit(0))
    minute = F.coalesce(_int(F.element_at(parts, 5)), F.lit(0))
    sec = F.coalesce(_int(F.element_at(parts, 6)), F.lit(0))
    ampm = F.lower(F.element_at(parts, 7))
    hour = F.when(ampm == "", h).when(
        (h >= 1) & (h <= 12), (h % 12) + F.when(ampm == "pm", F.lit(12)).otherwise(F.lit(0))
    )
    ts = F.call_function("try_make_timestamp_ntz", year, month, day, hour, minute, sec)
    return F.when(sec < 60, ts)


_PARSED: dict[str, Column] = {}


def _canonical(s: Column) -> Column:
    """'year|month|day|hour|minute|second|ampm|swappable' for the first layout that matches."""
    out = None
    for pattern, template, ambiguous in _LAYOUTS:
        value = F.regexp_replace(s, pattern, template + ("|1" if ambiguous else "|0"))
        out = F.when(s.rlike(pattern), value) if out is None else out.when(s.rlike(pattern), value)
    return out


def parse_datetime(c: Column) -> Column:
    """Parse date text to ``timestamp_ntz``; NULL when no layout fits or the date is impossible.

    Layouts, first fit wins: yyyy-M-d (also ISO 8601 with 'T', fraction and offset, the
    offset ignored), yyyy/M/d, M/d/yyyy, d/M/yyyy, M-d-yyyy, d-M-yyyy, d MMM yyyy and
    MMM d, yyyy, each optionally followed by H:m, H:m:s or h:m AM/PM.
    """
    # The canonical fields are bound once (as a one-element array mapped by a lambda), so
    # the layout matching is not repeated for each field that reads them.
    parts = F.split(_canonical(F.trim(c.cast("string"))), r"\|", -1)

    def build(p: Column) -> Column:
        return F.coalesce(_build(p, False), F.when(F.element_at(p, 8) == "1", _build(p, True)))

    return F.element_at(F.transform(F.array(parts), build), 1)


def parse_datetime_named(name: str) -> Column:
    """:func:`parse_datetime` of the column called ``name``.

    The expression takes about a thousand calls to build, so it is kept per column
    name; a reference by name resolves against whichever table it is used on.
    """
    known = _PARSED.get(name)
    if known is None:
        known = parse_datetime(F.col("`" + name.replace("`", "``") + "`"))
        if len(_PARSED) < 256:
            _PARSED[name] = known
    return known


def format_datetime(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


DATE_PART_SUFFIXES = ("year", "month", "day", "dayofweek", "hour", "minutes", "seconds")


def date_part_columns(ts: Column, prefix: str) -> list[Column]:
    """Seven integer parts of a timestamp; day of week runs Sunday = 1 to Saturday = 7."""
    fns = (F.year, F.month, F.dayofmonth, F.dayofweek, F.hour, F.minute, F.second)
    return [fn(ts).cast("int").alias(f"{prefix}_{suffix}") for fn, suffix in zip(fns, DATE_PART_SUFFIXES)]
