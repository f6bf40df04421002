"""Tables without rows, columns of lists, codes in CSV files and notes full of typos keep what they hold."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sparkscrub.operators import profile
from sparkscrub.operators.spelling import correct_spelling
from tests.conftest import data_dir
from tests.test_spelling import brute_force


def test_detectors_give_every_column_of_an_empty_table_a_row(spark):
    empty = spark.createDataFrame([], "b string, a double, d date, l array<string>")
    wanted = {
        profile.profile_missing: ["b", "a", "d", "l"], profile.profile_constant: ["b", "a", "d", "l"], profile.detect_url_columns: ["b"],
        profile.detect_datetime_columns: ["b", "d"], profile.detect_numeric_strings: ["b"], profile.detect_dirty_numeric: ["b", "a"],
        profile.detect_skewed_columns: ["a"],
    }
    for detect, names in wanted.items():
        rows = detect(empty).collect()
        assert [r["column_name"] for r in rows] == names, detect.__name__
        assert all(value in (0, None) for r in rows for name, value in r.asDict().items() if name.endswith("_count")), detect.__name__
    assert [r["column_name"] for r in profile.profile_columns(empty).collect()] == empty.columns


def test_lists_are_constant_only_if_their_items_are(spark):
    rows = spark.createDataFrame([(["a, b"], [1], None), (["a", "b"], [1], None)], "differ array<string>, same array<int>, none string")
    assert {r["column_name"]: r["flagged"] for r in profile.constant_flags(rows).collect()} == {"differ": False, "same": True, "none": False}


def test_notes_and_makes_match_brute_force(spark):
    lexicon = spark.read.parquet(os.path.join(data_dir("sf0.001"), "lexicon.parquet"))
    words = {r.word: r.freq for r in lexicon.collect()}
    for table, key, column in (("property_sales", "sale_id", "agent_notes"), ("traffic_stops", "stop_id", "make")):
        rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).select(key, column).orderBy(F.xxhash64(key)).limit(150)
        got = sorted(map(tuple, correct_spelling(rows, [column], lexicon).collect()), key=repr)
        assert got == sorted(((r[0], brute_force(r[1], words)) for r in rows.collect()), key=repr)
