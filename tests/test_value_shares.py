"""Shifts between deliveries, telling columns and repeated intake, against plain Python."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkscrub.functions import clean_number
from sparkscrub.jobs import deliveries, sales
from sparkscrub.jobs.sales import neighborhood_fill_recipe
from sparkscrub.operators.intake import append_new
from sparkscrub.operators.value_shares import distribution_shift, feature_importance
from sparkscrub.plans import save_recipe
from sparkscrub.session import fresh_folder
from tests.conftest import data_dir

TOKENS = {"null", "none", "n/a", "na", "nan", "nans"}


def present(value):
    if isinstance(value, float) and math.isnan(value) or isinstance(value, str) and value.strip(" ").lower() in TOKENS:
        return None
    return value


def shift(old, new, numeric):
    shares = []
    for values in (old, new):
        held = [v for v in map(present, values) if v is not None]
        shares.append(((len(values) - len(held)) / len(values) if values else None, Counter(held), len(held)))
    (old_missing, a, n), (new_missing, b, m) = shares
    if not n or not m:
        return old_missing, new_missing, None
    if not numeric:
        return old_missing, new_missing, sum(abs(a[v] / n - b[v] / m) for v in a.keys() | b.keys()) / 2
    most = up_a = up_b = 0
    for v in sorted(a.keys() | b.keys()):
        up_a, up_b = up_a + a[v], up_b + b[v]
        most = max(most, abs(up_a / n - up_b / m))
    return old_missing, new_missing, most


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shift_of_each_column_equals_plain_counts(spark, folder):
    old, new = sales.sales(spark, data_dir(folder)), deliveries.later_sales(spark, data_dir(folder))
    priced = [df.withColumns({c: clean_number(F.col(c)) for c in deliveries.NUMBERS_AS_TEXT}).toArrow().to_pylist() for df in (old, new)]
    got = {r["column_name"]: r for r in deliveries.distribution_shift_next(spark, data_dir(folder)).collect()}
    assert len(got) == len(old.columns) - 6
    for name, row in got.items():
        want = shift(*[[r[name] for r in rows] for rows in priced], row["role"] == "numerical")
        assert row[2:] == pytest.approx(want, abs=1e-9), name


def test_shift_is_symmetric_and_empty_tables_have_none(spark):
    a = spark.createDataFrame([(1.0, "x"), (2.0, None), (float("nan"), "y")], "n double, t string")
    b = spark.createDataFrame([(2.0, "x"), (3.0, "x")], "n double, t string")
    there, back = ({r[0]: r["distance"] for r in distribution_shift(*pair, ["n", "t"]).collect()} for pair in ((a, b), (b, a)))
    assert there == back == {"n": 0.5, "t": 0.5}
    assert {tuple(r)[2:] for r in distribution_shift(a, b.limit(0), ["t"]).collect()} == {(1 / 3, None, None)}
    assert {tuple(r)[2:] for r in distribution_shift(a.limit(0), b.limit(0), ["t"]).collect()} == {(None, None, None)}


def importance(old, new, name, numeric):
    cells = [[(present(r[name]), r["y"]) for r in rows if r["y"] is not None] for rows in (old, new)]
    ranked = sorted(v for v, _ in cells[0] if v is not None) if numeric else []

    def group(v):
        return v if v is None or not numeric else 10 * bisect_left(ranked, v) // len(ranked) if ranked else -1

    groups = defaultdict(list)
    for v, y in cells[0]:
        groups[group(v)].append(y)
    mean = sum(y for _, y in cells[0]) / len(cells[0])
    guess = {g: sum(ys) / len(ys) for g, ys in groups.items()}
    plain = sum((y - mean) ** 2 for _, y in cells[1])
    return round(1 - sum((y - guess.get(group(v), mean)) ** 2 for v, y in cells[1]) / plain, 6) if plain else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_importance_of_each_column_equals_plain_means(spark, folder):
    rows = []
    for df in (sales.sales(spark, data_dir(folder)), deliveries.later_sales(spark, data_dir(folder))):
        price = clean_number(F.col("sale_price"))
        typed = df.withColumns({"y": F.when(price > 0, F.ln(price)), "sale_date": deliveries.parse_datetime(F.col("sale_date")),
                                **{c: clean_number(F.col(c)) for c in ("land_square_feet", "gross_square_feet")}})
        rows.append(typed.toArrow().to_pylist())
    numeric = {"received_at", "sale_date", "land_square_feet", "gross_square_feet", "block", "lot", "residential_units", "commercial_units",
               "total_units", "year_built", "assessed_value"}
    got = deliveries.select_features_next(spark, data_dir(folder)).collect()
    assert len(got) == len(sales.sales(spark, data_dir(folder)).columns) - 4
    for name, found, important in got:
        want = importance(*rows, name, name in numeric)
        assert found == pytest.approx(want, abs=2e-6), name
        assert important == (found is not None and found >= 0.001)


def test_importance_without_a_target_is_null(spark):
    df = spark.createDataFrame([(1, None)], "a int, y double")
    assert [tuple(r) for r in feature_importance(df, df, F.col("y"), ["a"]).collect()] == [("a", None, False)]


def test_a_delivery_is_taken_in_once(spark):
    folder = data_dir("odd")
    recipe = save_recipe(neighborhood_fill_recipe(sales.sales(spark, folder)), fresh_folder(spark, "recipe"))
    prepared, quarantine = fresh_folder(spark, "prepared"), fresh_folder(spark, "quarantine")
    delivery = deliveries.later_sales(spark, folder)
    tables = [deliveries.take_in(df, recipe, prepared, quarantine) for df in (delivery, delivery.unionByName(delivery).repartition(3))]
    first, again = ([sorted(map(repr, t.collect())) for t in pair] for pair in tables)
    assert first == again and len(first[0]) + len(first[1]) == delivery.select("sale_id").distinct().count()
    assert all(r["label"] is not None for r in tables[0][0].collect()) and all(r["label"] is None for r in tables[0][1].collect())


def test_append_new_treats_null_keys_as_equal(spark):
    location = fresh_folder(spark, "appended")
    df = spark.createDataFrame([(None, "a"), (1, "b")], "k int, v string")
    append_new(df, location, ["k"])
    more = df.unionByName(spark.createDataFrame([(2, "c")], "k int, v string"))
    assert sorted(r["v"] for r in append_new(more, location, ["k"]).collect()) == ["a", "b", "c"]
