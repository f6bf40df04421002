"""Hand-written cases for the cleaning expressions."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from sparkscrub.functions import (
    clean_number, clean_url, format_datetime, normalize_id, normalize_text, parse_datetime, parse_number, squeeze_repeats,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


URLS = [
    ("HTTPS://Shop.Example.com/the/Blue-shoes/blue?ref=A#top", "shop.example.com/blue/shoes/ref/top"),
    ("example.com/a/cart/cart", "example.com/cart"),
    ("http://example.com", "example.com"),
    ("http://example.com:8080/x y", "example.com:8080/x/y"),
    ("https://example.com/café%20menu", "example.com/café/20menu"),
    (None, None),
]


def test_clean_url(spark):
    got = one_column(spark, [u for u, _ in URLS]).select(clean_url(F.col("v")).alias("k")).collect()
    assert [r.k for r in got] == [k for _, k in URLS]


def test_clean_url_base(spark):
    got = one_column(spark, ["https://Shop.example.com/a/b"]).select(clean_url(F.col("v"), "shop.example.com").alias("k")).first()
    assert got.k == "shop.example.com/b"


DATES = [
    ("2019-11-23 14:05:09", dt.datetime(2019, 11, 23, 14, 5, 9), 7),
    ("03/04/2019", dt.datetime(2019, 3, 4), 2),
    ("4 Mar 2019", dt.datetime(2019, 3, 4), 2),
    ("13/04/2019", dt.datetime(2019, 4, 13), 7),
    ("2019/3/4 7:05", dt.datetime(2019, 3, 4, 7, 5), 2),
    ("02/30/2019", None, None),
    ("12-345-6789", None, None),
    ("2016-01-16T00:00:00.000Z", dt.datetime(2016, 1, 16), 7),
    ("1980-11-30T11:25:42.138-05:00", dt.datetime(1980, 11, 30, 11, 25, 42), 1),
    ("March 4, 2019", dt.datetime(2019, 3, 4), 2),
    ("03-04-19", dt.datetime(2019, 3, 4), 2),
    ("10-22-94", dt.datetime(1994, 10, 22), 7),
    ("3/4/2019 12:00 AM", dt.datetime(2019, 3, 4), 2),
    ("7/9/2012 1:19 PM", dt.datetime(2012, 7, 9, 13, 19), 2),
    ("  2000-03-26 ", dt.datetime(2000, 3, 26), 1),
    ("00/00/0000", None, None),
    ("unknown", None, None),
    ("2019", None, None),
    ("1/1/2000 13:00 PM", None, None),
    ("", None, None),
    (None, None, None),
]


def test_parse_datetime(spark):
    df = one_column(spark, [d for d, _, _ in DATES]).select(parse_datetime(F.col("v")).alias("ts"))
    rows = df.select("ts", F.dayofweek("ts").alias("dow")).collect()
    assert [(r.ts, r.dow) for r in rows] == [(t, w) for _, t, w in DATES]


def test_format_keeps_wall_clock(spark):
    r = one_column(spark, ["2019-03-04T05:06:07.9+09:00"]).select(format_datetime(parse_datetime(F.col("v"))).alias("f")).first()
    assert r.f == "2019-03-04 05:06:07"


NUMBERS = [("$1,250.50", 1250.5), ("-5", -5.0), ("1e-3", 0.001), ("45%", 45.0), ("12 kg", None), ("12F", None),
           ("2019-01-02", None), ("$ -", None), ("3/4/2019", 342019.0), (" $ 1,250,000 ", 1250000.0), ("", None), (None, None)]


def test_clean_number(spark):
    got = one_column(spark, [n for n, _ in NUMBERS]).select(clean_number(F.col("v")).alias("x")).collect()
    assert [r.x for r in got] == [x for _, x in NUMBERS]


def test_parse_number_as_it_stands(spark):
    got = one_column(spark, ["45", "45.0", " 45", "45 mph", "UNK", "", "+.5", "1e3", None]).select(parse_number(F.col("v")).alias("x")).collect()
    assert [r.x for r in got] == [45.0, 45.0, None, None, None, None, 0.5, 1000.0, None]


def test_text_rules(spark):
    df = one_column(spark, [" Hello, Wörld! ", "cooool   1000", "OF-1234", None])
    r = df.select(normalize_text(F.col("v")).alias("t"), squeeze_repeats(F.col("v")).alias("s"),
                  normalize_id(F.col("v")).alias("i")).collect()
    assert r[0].t == "hello  w rld "
    assert r[1].s == "cool   1000"
    assert r[2].i == "of1234"
    assert (r[3].t, r[3].s, r[3].i) == (None, None, None)


@pytest.mark.parametrize("expr", [normalize_id, squeeze_repeats, lambda c: normalize_text(normalize_text(c))])
def test_idempotent(spark, expr):
    df = one_column(spark, [" Of_1234 ", "aaaaabbb", "x--Y", None])
    once = df.select(expr(F.col("v")).alias("v"))
    twice = once.select(expr(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()


def test_dirty_numbers_are_those_that_parse_once_stripped(spark):
    texts = [("".join(t),) for n in range(6) for t in product("1.-e$\nx", repeat=n)]
    stripped = F.when(~F.col("t").rlike("[a-df-zA-DF-Z]"), parse_number(F.regexp_replace("t", "[^a-zA-Z0-9.+-]", "")))
    df = spark.createDataFrame(texts, "t string")
    assert df.where(~clean_number(F.col("t")).eqNullSafe(stripped)).collect() == []
    assert df.where(clean_number(F.col("t")).isNotNull()).count() > 100
