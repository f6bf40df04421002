"""Property tests: number cleaning and missing tokens against plain-Python statements of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkscrub.functions import DEFAULT_MISSING_TOKENS, clean_number, is_missing, parse_number
from pyspark.sql import types as T

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")

pieces = st.sampled_from(["1", "0", "25", ".", ",", "-", "+", "$", " ", "e", "E", "5", "%", "kg", "x", "NA", "é", "1e3", "١"])
texts = st.lists(pieces, min_size=0, max_size=6).map("".join)


def py_parse(s):
    if s is None or not NUMBER.fullmatch(s) or not s.isascii():
        return None
    return float(s)


def py_clean(s):
    if s is None:
        return None
    return py_parse(re.sub(r"[^a-zA-Z0-9.+-]", "", s))


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_number_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_number(F.col("v")).alias("p"), clean_number(F.col("v")).alias("c")).collect()
    for v, r in zip(values, got):
        assert r.p == py_parse(v), v
        assert r.c == py_clean(v), v


@settings(max_examples=4, deadline=None)
@given(st.lists(st.sampled_from(["NULL", " none ", "N/A", "na", "NaN", "nans", "nonessential", "", " ", "x", "Na n"]), min_size=1, max_size=30))
def test_missing_tokens_are_whole_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.m for r in df.select(is_missing(F.col("v"), T.StringType()).alias("m")).collect()]
    assert got == [v.strip(" ").lower() in DEFAULT_MISSING_TOKENS for v in values]
