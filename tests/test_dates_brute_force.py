"""Date parsing compared with an independent parser built on Python's strptime."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from sparkscrub.functions import format_datetime, parse_datetime
from tests.conftest import data_dir

TIMES = ["", " %H:%M", " %H:%M:%S", " %I:%M %p"]
# Year-last layouts in the order they are tried; %Y is used for four-digit years, %y for two.
YEAR_LAST = ["%m/%d/{y}", "%d/%m/{y}", "%m-%d-{y}", "%d-%m-{y}", "%d %b {y}", "%d %B {y}", "%b %d, {y}", "%B %d, {y}"]
YEAR_FIRST = ["%Y-%m-%d", "%Y/%m/%d"]


def reference_parse(text):
    if text is None:
        return None
    s = text.strip(" ")
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T.*|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[.,]\d+.*|.*(Z|[+-]\d{2}:\d{2})", s):
        try:
            return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).replace(tzinfo=None, microsecond=0)
        except ValueError:
            return None
    last = re.search(r"(\d+)$|(\d+)(?= \d{1,2}:)", s)
    year_digits = len(last.group(1) or last.group(2)) if last else 0
    formats = list(YEAR_FIRST)
    if year_digits in (2, 4):
        y = "%Y" if year_digits == 4 else "%y"
        formats += [f.format(y=y) for f in YEAR_LAST]
    for f in formats:
        for t in TIMES:
            try:
                value = dt.datetime.strptime(s, f + t)
            except ValueError:
                continue
            if f.startswith("%Y") and not re.match(r"\d{4}", s):
                continue
            return value
    return None


@pytest.mark.parametrize("table,column", [("date_texts", "dates"), ("property_sales", "sale_date"), ("traffic_stops", "date_of_stop")])
def test_parse_matches_reference(spark, table, column):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{table}.parquet")).select(F.col(column).alias("v")).distinct()
    rows = df.select("v", parse_datetime(F.col("v")).alias("ts")).collect()
    # Internal runs of spaces are not accepted by the library, while strptime accepts them.
    wrong = [(r.v, r.ts, reference_parse(r.v)) for r in rows
             if r.ts != reference_parse(r.v) and not re.search(r"\S\s{2,}\S", r.v or "")]
    assert not wrong, wrong[:10]


def test_normalized_text_form(spark):
    df = spark.createDataFrame([("4 Mar 2019",), ("3/4/2019 12:00 AM",), ("02/30/2019",), (None,)], "v string")
    got = [r.f for r in df.select(F.coalesce(format_datetime(parse_datetime(F.col("v"))), F.col("v")).alias("f")).collect()]
    assert got == ["2019-03-04 00:00:00", "2019-03-04 00:00:00", "02/30/2019", None]
