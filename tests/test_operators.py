"""Operators on small tables built here, including boundaries and awkward schemas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkscrub.operators import (
    detect_datetime_columns, detect_dirty_numeric, detect_numeric_strings, detect_skewed_columns, detect_url_columns,
    drop_columns, encode_categories, impute_categories, impute_mean, normalize_missing, profile_constant, profile_missing,
    reduce_skew, reorder_columns, split_datetime,
)
from sparkscrub.operators.columns import flagged_names
from sparkscrub.operators.profile import approx_distinct_profile, constant_flags, examined_cells


def col(spark, values, kind="string", name="c"):
    return spark.createDataFrame([(v,) for v in values], f"`{name}` {kind}")


def flag(df_profile, name="c"):
    return {r.column_name: r.flagged for r in df_profile.collect()}[name]


def test_missing_boundary(spark):
    three = col(spark, [None, "NA", " None "] + ["x"] * 7)
    two = col(spark, [None, "na"] + ["x"] * 8)
    nonessential = col(spark, ["nonessential"] * 10)
    assert flag(profile_missing(three, 30)) is True
    assert flag(profile_missing(two, 30)) is False
    assert flag(profile_missing(nonessential, 30)) is False
    assert profile_missing(col(spark, []), 30).where("flagged").count() == 0


def test_constant_rules(spark):
    assert flag(profile_constant(col(spark, ["a", "a", None]))) is True
    assert flag(profile_constant(col(spark, ["a", "b"]))) is False
    assert flag(profile_constant(col(spark, [None, None]))) is False
    nan = spark.createDataFrame([(float("nan"),), (float("nan"),), (None,)], "c double")
    assert flag(profile_constant(nan)) is True
    for values in (["a", "a", None], ["a", "b"], [None, None]):
        df = col(spark, values)
        assert flag(constant_flags(df)) == flag(profile_constant(df))


def test_url_and_date_shares(spark):
    half = col(spark, ["http://a.com/x", "https://b.org", "plain", "text"])
    first_only = col(spark, ["http://a.com/x"] + ["plain"] * 9)
    assert flag(detect_url_columns(half)) is True
    assert flag(detect_url_columns(first_only)) is False
    dates = col(spark, ["03/04/2019", "2019-01-02", "x", "y"])
    assert flag(detect_datetime_columns(dates)) is True
    assert flag(detect_datetime_columns(col(spark, ["03/04/2019"] + ["x"] * 9))) is False


def test_numeric_string_rule(spark):
    assert flag(detect_numeric_strings(col(spark, ["0", "1", "?", "?"]))) is True
    assert flag(detect_numeric_strings(col(spark, ["0", "1", "?", "x"]))) is False
    assert flag(detect_numeric_strings(col(spark, [None, None]))) is False


def test_dirty_numeric_boundary(spark):
    ok = col(spark, [str(i) for i in range(96)] + ["x"] * 4)
    edge = col(spark, [str(i) for i in range(95)] + ["x"] * 5)
    assert flag(detect_dirty_numeric(ok)) is True
    assert flag(detect_dirty_numeric(edge)) is False


def test_skew_distinct_boundary(spark):
    many = [float(i) for i in range(49)] + [1000.0] * 3
    fifty = col(spark, many, "double")
    fifty_one = col(spark, many + [5000.0], "double")
    assert flag(detect_skewed_columns(fifty)) is False
    assert flag(detect_skewed_columns(fifty_one)) is True


def test_reduce_skew_known_values(spark):
    df = col(spark, [-2.0, 0.0, 1.0, 100.0], "double", "x")
    got = [r.x for r in reduce_skew(df, ["x"]).collect()]
    assert got == [-4.605, 0.698, 1.102, 4.625]


def test_encode_ties_and_null(spark):
    df = col(spark, ["b", "a", "c", "c", None], name="k")
    assert [r.k_index for r in encode_categories(df, ["k"]).collect()] == [2.0, 1.0, 0.0, 0.0, 3.0]


def test_impute_mean_not_truncated(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "n int")
    assert [r.n for r in impute_mean(df, ["n"]).collect()] == [1.0, 2.0, 1.5]


def test_mode_fill_ties_smallest(spark):
    df = col(spark, ["b", "a", "b", "a", "N/A", None])
    assert [r.c for r in impute_categories(df, ["c"]).collect()] == ["b", "a", "b", "a", "a", "a"]


def test_normalize_missing_idempotent(spark):
    df = spark.createDataFrame([(" NaN ", float("nan")), ("", 0.0), ("UNK", None)], "s string, d double")
    once = normalize_missing(df)
    assert once.collect() == normalize_missing(once).collect()
    assert [tuple(r) for r in once.collect()] == [(None, None), ("", 0.0), ("UNK", None)]


def test_awkward_names(spark):
    df = spark.createDataFrame([("1", "a", "2019-01-02")], "`SALE PRICE` string, `a.b` string, d string")
    assert reorder_columns(df, ["a.b", "SALE PRICE"]).columns == ["a.b", "SALE PRICE"]
    assert drop_columns(df, ["a.b"]).columns == ["SALE PRICE", "d"]
    with pytest.raises(ValueError):
        drop_columns(df, ["missing"])
    clash = spark.createDataFrame([("2019-01-02", 1)], "d string, d_year int")
    with pytest.raises(ValueError):
        split_datetime(clash, ["d"])


def test_no_numeric_column_and_empty_table(spark):
    df = spark.createDataFrame([], "s string, b boolean")
    assert detect_skewed_columns(df).count() == 0
    assert flagged_names(profile_missing(df, 30)) == []


def test_approx_distinct_close_and_exact_small(spark):
    df = spark.range(20000).select((F.col("id") % 7919).alias("many"), F.lit("same").alias("one"),
                                   F.lit(None).cast("string").alias("none"))
    got = {r.column_name: r.distinct_estimate for r in approx_distinct_profile(df).collect()}
    assert abs(got["many"] - 7919) <= 0.05 * 7919
    assert got["one"] == 1.0 and got["none"] == 0.0


def test_codes_rank_labels_by_count_then_text(spark):
    rows = [("b",), ("a",), ("c",), ("c",), (None,), ("d",), ("a",), ("c",)]
    df = spark.createDataFrame(rows, "k string").withColumn("j", F.upper("k"))
    out = encode_categories(df, ["k", "j"]).collect()
    assert sorted(map(tuple, out)) == [(x, x) for x in (0.0, 0.0, 0.0, 1.0, 1.0, 2.0, 3.0, 4.0)]


def test_cells_of_many_columns_are_tested_by_one_expression(spark, capsys):
    df = spark.createDataFrame([("1,5 ", " NA ", "2019-01-02", float("nan")), ("12:30", None, "http://a.b", 1.0)], "p string, q string, r string, x double")
    cells = examined_cells(df, [(f.name, f.dataType) for f in df.schema.fields])
    found = {(r.column_name, r.v): [k for k in ("url", "date", "number") if r[k]] for r in cells.collect()}
    assert found == {("p", "1,5 "): ["number"], ("p", "12:30"): [], ("q", None): [], ("r", "2019-01-02"): ["date"], ("r", "http://a.b"): ["url"],
                     ("x", None): [], ("x", "1.0"): []}
    cells.explain()
    assert capsys.readouterr().out.count("lower(trim(") == 1
