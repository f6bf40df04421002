"""Approximate profiles against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sparkscrub.operators import approx_top_labels, sample_skew_profile
from tests.conftest import data_dir


def test_top_labels_bounds(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "traffic_stops.parquet"))
    cols = ["make", "color", "officer_ref"]
    got = {(r.column_name, r.label): r.est_count for r in approx_top_labels(df, cols, 0.01).collect()}
    for c in cols:
        n = df.where(F.col(c).isNotNull()).count()
        exact = {r[c]: r["count"] for r in df.where(F.col(c).isNotNull()).groupBy(c).count().collect()}
        for label, k in exact.items():
            if k >= 0.01 * n:
                assert (c, label) in got, (c, label)
                assert abs(got[(c, label)] - k) <= 0.01 * k
            if k < 0.005 * n:
                assert (c, label) not in got


def test_sample_skew_profile_full_sample_is_exact(spark):
    df = spark.range(1000).select((F.col("id") ** 3).cast("double").alias("x"), (F.col("id") % 3).alias("y"))
    rows = {r.column_name: r for r in sample_skew_profile(df, sample_rows=10_000).collect()}
    exact = df.agg(F.skewness("x")).first()[0]
    assert abs(rows["x"].skewness - exact) < 1e-9
    assert rows["x"].method == "log" and rows["y"].method == "none"
