"""Streaming jobs on files delivered in two rounds: nothing lost, nothing repeated."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from sparkscrub.operators import profile_missing
from sparkscrub.streaming import clean_stops_stream, latest_versions_stream, profile_missing_stream, read_latest
from sparkscrub.streaming.streams import committed_batches, read_batches
from tests.conftest import data_dir


def delivered(spark, df, parts: int):
    """Write ``df`` as ``parts`` files in a staging folder made for this test; returns their paths."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.withColumn("__part", F.col("stop_id") % parts).write.partitionBy("__part").parquet(os.path.join(staging, "out"))
    files = []
    for root, _, names in os.walk(os.path.join(staging, "out")):
        files += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    return sorted(files)


def drop_files(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        part = os.path.basename(os.path.dirname(f)).replace("=", "-")
        shutil.copy(f, os.path.join(landing, f"arrival{part}-{os.path.basename(f)}"))


def test_clean_stream_restarts_without_loss_or_repeats(spark):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "traffic_stops.parquet"))
    files = delivered(spark, src, 4)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    schema = src.drop("__part").schema
    drop_files(files[:2], landing)
    clean_stops_stream(spark, landing, out, ckpt, schema)
    drop_files(files[2:], landing)
    clean_stops_stream(spark, landing, out, ckpt, schema)
    clean_stops_stream(spark, landing, out, ckpt, schema)
    got = spark.read.parquet(out)
    assert got.count() == src.count()
    assert got.select("stop_id").distinct().count() == src.count()


def test_running_profile_equals_batch(spark):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "traffic_stops.parquet"))
    files = delivered(spark, src, 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    drop_files(files[:1], landing)
    profile_missing_stream(spark, landing, out, ckpt, src.schema)
    drop_files(files[1:], landing)
    profile_missing_stream(spark, landing, out, ckpt, src.schema)
    got = read_batches(spark, out, latest_only=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, profile_missing(src, 30.0).collect()))


def test_latest_versions_do_not_depend_on_arrival(spark):
    rows = [(k, at, f"f{at % 3}", None if at % 5 == 0 else float(at)) for k in (1, 2, 3, None) for at in range(k or 4, 9)]
    want = {(k, 8, "f2", 8.0, 9 - (k or 4)) for k in (1, 2, 3, None)}
    df = spark.createDataFrame(rows + rows[:4], "stop_id int, at int, file string, x double")
    slices = [(1, 4), (4, 6), (6, 9)]
    for arriving in (slices, slices[::-1]):  # the second time, old versions come last
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
        for start, end in arriving:  # the stream stops and restarts after each file
            df.where((F.col("at") >= start) & (F.col("at") < end)).coalesce(1).write.mode("append").parquet(landing)
            latest_versions_stream(spark, landing, out, ckpt, df.schema, "stop_id", ["at", "file"], "n")
        assert {tuple(r[c] for c in ("stop_id", "at", "file", "x", "n")) for r in read_latest(spark, out, "stop_id").collect()} == want


def test_running_profile_of_struct_fields(spark):
    df = spark.createDataFrame([((1.0, None),), (None,), ((float("nan"), "none"),)], "s struct<a double, b string>")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    df.coalesce(1).write.parquet(landing)
    profile_missing_stream(spark, landing, out, ckpt, df.schema, fields=True)
    assert {r["column_name"]: r["missing_count"] for r in read_batches(spark, out, latest_only=True).collect()} == {"s": 1, "s.a": 2, "s.b": 3}


def test_small_files_share_a_batch(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    rows = spark.range(60).selectExpr("id % 20 AS k", "id AS v", "'x' AS w")
    rows.repartition(12).write.parquet(landing)
    latest_versions_stream(spark, landing, out, os.path.join(work, "ckpt"), rows.schema, "k", ["v"], "versions")
    assert len(committed_batches(spark, out)) == 1
    assert sorted(map(tuple, read_latest(spark, out, "k").collect())) == [(k, k + 40, "x", 3) for k in range(20)]
    latest_versions_stream(spark, landing, out + "-2", os.path.join(work, "ckpt-2"), rows.schema, "k", ["v"], "versions", max_files_per_trigger=5)
    assert len(committed_batches(spark, out + "-2")) == 3
    assert read_latest(spark, out + "-2", "k").exceptAll(read_latest(spark, out, "k")).count() == 0
