"""Merging deliveries, features from earlier rows, profiles of periods and recipes that outlive a delivery, against brute force."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from sparkscrub.functions import DEFAULT_MISSING_TOKENS
from sparkscrub.jobs import deliveries, sales
from sparkscrub.operators.history import previous_match, trailing_sums
from sparkscrub.operators.versions import compare_versions, latest_versions
from sparkscrub.plans import AutoPrepare, chain_steps, drift_report, fitted_values, refresh_recipe, CategoryEncoder, MeanImputer
from tests.conftest import data_dir

START = dt.datetime(2020, 3, 28)


def low(value):
    """Sort key in which None is lowest."""
    return (value is not None, value)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_master_has_the_latest_version_of_each_sale(spark, folder):
    df = deliveries.all_sales(spark, data_dir(folder))
    versions = {}
    for row in deliveries.typed_sales(df).collect():
        versions.setdefault(row["sale_id"], []).append(row)
    want = set()
    for rows in versions.values():
        best = max(rows, key=lambda r: (r["received_at"], r["source_file"], *map(low, r)))
        want.add((*best, len({(r["received_at"], r["source_file"]) for r in rows})))
    got = deliveries.build_sales_master(spark, data_dir(folder))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_copies_and_order_do_not_change_the_latest_versions(spark):
    rows = [(1, 5, None, "b"), (1, 5, 2.0, None), (1, 4, 9.0, "z"), (None, 1, 1.0, "a"), (2, None, 1.0, "a"), (2, 0, None, None)]
    df = spark.createDataFrame(rows, "id int, at int, x double, y string")
    want = {(1, 5, 2.0, None, 2), (None, 1, 1.0, "a", 1), (2, 0, None, None, 2)}
    for table in (df, df.unionByName(df).repartition(5)):
        assert {tuple(r) for r in latest_versions(table, ["id"], ["at"], "n").collect()} == want


def history(rng, n):
    """Made-up events; a third of them belong to one key, and many share an instant or repeat an item."""
    rows = []
    for i in range(n):
        key = rng.choice(["hot", "hot", rng.choice("abc"), rng.choice("defghi"), None])
        at = START + dt.timedelta(hours=rng.randrange(4000) / 4)
        rows.append((i, key, at, rng.randrange(n // 6), rng.choice([None, float(rng.randrange(9)), float(rng.randrange(9))])))
    return rows + rows[:5]


@pytest.mark.parametrize("rows_per_slice", [40, 10_000])
def test_previous_match_equals_brute_force(spark, rows_per_slice):
    rows = history(Random(4), 700)
    df = spark.createDataFrame(rows, "id int, key string, at timestamp_ntz, item int, value double")
    want = Counter()
    for i, key, at, item, value in rows:
        found = max(((t, other, v) for _, k, t, other, v in rows if k == key and k is not None and t < at and other != item and v is not None), default=None)
        want[i, found and found[2], found and found[0]] += 1
    got = previous_match(df, "key", "at", "item", "value", rows_per_slice)
    assert Counter(tuple(r) for r in got.select("id", "previous_value", "previous_at").collect()) == want
    assert previous_match(df.limit(0), "key", "at", "item", "value").count() == 0


def test_trailing_sums_equal_brute_force(spark):
    rows = history(Random(8), 900)
    df = spark.createDataFrame(rows, "id int, key string, at timestamp_ntz, item int, value double")
    by_key = {}
    for _, key, at, _, value in rows:
        by_key.setdefault(key, []).append((at, value))
    want = Counter()
    for i, key, at, _, _ in rows:
        seen = sorted(by_key[key], key=lambda r: r[0])
        times = [t for t, _ in seen]
        recent = [v for _, v in seen[bisect_left(times, at - dt.timedelta(days=30)):bisect_right(times, at - dt.timedelta(microseconds=1))]]
        known = [v for v in recent if v is not None]
        want[(i, len(recent), len(known), sum(known)) if key else (i, None, None, None)] += 1
    got = trailing_sums(df, "key", "at", "value")
    assert Counter(tuple(r) for r in got.select("id", "recent_rows", "recent_values", "recent_sum").collect()) == want
    assert trailing_sums(df.limit(0), "key", "at", "value").count() == 0


def test_versions_differ_where_any_value_does(spark):
    old = [(1, None, "x", 1.0), (2, "a", "b", float("nan")), (3, "a", None, 0.5), (4, "", "x", None), (6, "same", "same", 1.0)]
    new = [(1, "x", None, 1.0), (2, "a", "b", float("nan")), (3, "a ", None, 0.5), (5, "", "x", None), (6, "same", "same", 1.0)]
    shape = "id int, p string, q string, r double"
    a, b = spark.createDataFrame(old, shape), spark.createDataFrame(new, shape)
    want = {1: ("changed", ["p", "q"]), 3: ("changed", ["p"]), 4: ("removed", None), 5: ("added", None)}
    assert {r[0]: (r[1], r[2]) for r in compare_versions(a, b, "id").collect()} == want
    assert {r[0]: (r[1], r[2]) for r in compare_versions(a, b, "id", buckets=1).collect()} == want
    assert {r[0]: r[1] for r in compare_versions(b, a, "id").collect()} == {1: "changed", 3: "changed", 4: "added", 5: "removed"}


def test_profiles_of_periods_are_near_the_exact_ones(spark):
    df = sales.sales(spark, data_dir("sf0.01"))
    rows = df.drop("tags", "coords").collect()
    prices = {r["sale_id"]: r["sale_price"] for r in sales.clean_numeric_sales(spark, data_dir("sf0.01")).collect()}
    got = {(r["period"], r["column_name"]): r for r in deliveries.rollup_profile_sales(spark, data_dir("sf0.01")).collect()}
    periods = {p for r in rows for p in (r["received_at"].strftime("%Y-%m"), r["received_at"].strftime("%Y"), "all")}
    assert set(got) == {(p, c) for p in periods for c in rows[0].asDict()}
    for period in ("all", "2019", "2018-03"):
        some = [r for r in rows if period == "all" or r["received_at"].strftime("%Y-%m").startswith(period)]
        for column in ("address", "year_built", "easement", "record_type", "sale_price", "is_condo"):
            cells, profile = [r[column] for r in some], got[period, column]
            missing = sum(c is None or isinstance(c, str) and c.strip(" ").lower() in DEFAULT_MISSING_TOKENS for c in cells)
            distinct = len({c for c in cells if c is not None})
            assert (profile["row_count"], profile["missing_count"]) == (len(some), missing)
            assert abs(profile["distinct_estimate"] - distinct) <= (max(1, 0.05 * distinct) if distinct > 1 else 0)
            if column in ("year_built", "sale_price"):
                numbers = [x for r in some if (x := prices[r["sale_id"]] if column == "sale_price" else r[column]) is not None]
                assert sum(x < profile["median_estimate"] for x in numbers) <= 0.52 * len(numbers) >= sum(x > profile["median_estimate"] for x in numbers)
            else:
                assert profile["median_estimate"] is None


def test_unreadable_values_and_their_share(spark):
    df = sales.sales(spark, data_dir("sf0.01"))
    got = {(r["column_name"], r["raw_value"]): (r["row_count"], r["lost_share"]) for r in sales.unreadable_values_sales(spark, data_dir("sf0.01")).collect()}
    texts = [r["gross_square_feet"] for r in df.collect()]
    present = [t for t in texts if t is not None and t.strip(" ").lower() not in DEFAULT_MISSING_TOKENS]
    lost = Counter(t for t in present if not t.replace(",", "").strip().isdigit())
    assert {t: v for (c, t), v in got.items() if c == "gross_square_feet"} == {t: (n, pytest.approx(n / len(present))) for t, n in lost.items()}
    assert ("sale_date", "unknown") in got and ("sale_date", "02/30/2019") in got


def test_refreshing_equals_fitting_means_on_both_and_keeps_codes(spark):
    first = spark.createDataFrame([(1.0, "a"), (None, "b"), (3.0, "b"), (float("nan"), None)], "x double, c string")
    second = spark.createDataFrame([(8.0, "z"), (None, "y"), (None, "y"), (None, "a"), (None, "k")], "x double, c string")
    steps = [MeanImputer(columns=["x"]), CategoryEncoder(columns=["c"])]
    saved = chain_steps(first, steps)
    fresh = refresh_recipe(refresh_recipe(saved, second), second.limit(0))
    assert {(r[0], r[1]): r[2] for r in fitted_values(spark, fresh).collect()} == {
        ("x", ""): 4.0, ("c", "b"): 0.0, ("c", "a"): 1.0, ("c", "y"): 2.0, ("c", "k"): 3.0, ("c", "z"): 4.0}
    assert sorted(r["c_index"] for r in fresh.transform(second).collect()) == [1.0, 2.0, 2.0, 3.0, 4.0]
    assert {(r[0], r[1]): r[2] for r in fitted_values(spark, saved).collect()} == {("x", ""): 2.0, ("c", "b"): 0.0, ("c", "a"): 1.0}


def test_drift_counts_new_labels_and_lower_numbers(spark):
    first = spark.createDataFrame([(i, float(i % 7), "$%d" % (5 + i % 9), "ab"[i % 2]) for i in range(40)], "id int, x double, price string, c string")
    later = spark.createDataFrame([(1, -1.0, "$4", "a"), (2, None, "n/a", "new"), (3, 3.0, "?", "new"), (4, -2.0, "$90", None)], first.schema)
    got = {r[0]: tuple(r)[1:] for r in drift_report(AutoPrepare(keep=["id"]).fit(first), later).collect()}
    assert got == {"x": ("numerical", 3, 2, 2 / 3, 0.0, -2.0), "price": ("numerical", 2, 1, 0.5, 5.0, 4.0), "c": ("categorical", 3, 2, 2 / 3, None, None)}


def test_drift_of_the_later_delivery(spark):
    old, new = (t.collect() for t in (sales.sales(spark, data_dir("sf0.01")), deliveries.later_sales(spark, data_dir("sf0.01"))))
    got = {r["column_name"]: r for r in deliveries.prepare_sales_recipe_drift_next(spark, data_dir("sf0.01")).collect()}
    seen = {r["neighborhood"] for r in old}
    assert got["neighborhood"]["outside_count"] == sum(r["neighborhood"] not in seen for r in new if r["neighborhood"] is not None) > 0
    assert (got["lot"]["floor"], got["lot"]["lowest"]) == (min(r["lot"] for r in old), min(r["lot"] for r in new))
    assert not {"sale_id", "tags", "coords", "sale_date", "received_at", "easement", "record_type"} & set(got)
