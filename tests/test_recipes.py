"""Fitted recipes: frozen state, save and load, no job in transform, no Python UDF."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sparkscrub.jobs import sales
from sparkscrub.plans import (
    AutoPrepare, CategoryEncoder, MeanImputer, MissingTokens, ModeImputer, NumberCaster, chain_steps, load_recipe, recipe_report,
    save_recipe,
)
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def sales_df(spark, scale="sf0.001"):
    return spark.read.parquet(os.path.join(data_dir(scale), "property_sales.parquet"))


def jobs_started(spark, action) -> int:
    tracker = spark.sparkContext.statusTracker()
    group = "transform-check"
    spark.sparkContext.setJobGroup(group, "transform must not start a job")
    try:
        action()
    finally:
        spark.sparkContext.setJobGroup("", "")
    return len(tracker.getJobIdsForGroup(group))


def test_auto_prepare_roles_and_all_numeric(spark):
    df = sales_df(spark)
    model = AutoPrepare(keep=["sale_id"]).fit(df)
    out = model.transform(df)
    kinds = {f.dataType.typeName() for f in out.schema.fields if f.name != "sale_id"}
    assert kinds <= {"double", "integer"}
    roles = {r.column_name: r.role for r in recipe_report(spark, model).collect()}
    assert roles["easement"] == "sparse"
    assert roles["record_type"] == "constant"
    assert roles["sale_date"] == "datetime"
    assert roles["listing_url"] == "url"
    assert roles["year_built"] == "numerical"
    assert roles["tags"] == "other"
    assert out.count() == df.count()


def test_transform_starts_no_job_and_has_no_python(spark):
    df = sales_df(spark)
    model = AutoPrepare(keep=["sale_id"]).fit(df)
    assert jobs_started(spark, lambda: model.transform(df)) == 0
    plan = model.transform(df)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_saved_recipe_gives_equal_output(spark):
    df = sales_df(spark)
    nxt = spark.read.parquet(os.path.join(data_dir("sf0.001"), "property_sales_next.parquet"))
    model = AutoPrepare(keep=["sale_id"]).fit(df)
    location = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "recipe")
    save_recipe(model, location)
    loaded = load_recipe(location)
    assert jobs_started(spark, lambda: loaded.transform(nxt)) == 0
    a = sorted(map(tuple, model.transform(nxt).collect()), key=repr)
    b = sorted(map(tuple, loaded.transform(nxt).collect()), key=repr)
    assert a == b
    assert recipe_report(spark, model).collect() == recipe_report(spark, loaded).collect()


def test_recipe_statistics_are_frozen(spark):
    df = sales_df(spark)
    model = sales.price_recipe(df)
    nxt = spark.read.parquet(os.path.join(data_dir("sf0.001"), "property_sales_next.parquet"))
    shifted = nxt.withColumn("sale_price", F.lit("$5"))
    # A batch of identical prices would have no spread; frozen statistics still transform it.
    assert {r.sale_price for r in model.transform(shifted).select("sale_price").distinct().collect()} == {
        round(__import__("math").log(5.0 + model.stages[2].getState()["steps"]["sale_price"]["shift"]), 3)}


def test_chain_fits_new_model_each_time(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.001"), "traffic_stops.parquet")).select("stop_id", "color")
    steps = [MissingTokens(columns=["color"]), ModeImputer(columns=["color"]), CategoryEncoder(columns=["color"])]
    first = chain_steps(df, steps)
    second = chain_steps(df, steps)
    assert first is not second
    assert len(first.stages) == len(second.stages) == 3
    assert first.transform(df).collect() == second.transform(df).collect()


def test_mean_imputer_leaves_observed_cells(spark):
    df = spark.createDataFrame([(1, 3.0), (2, None), (3, float("nan")), (4, 5.0)], "id int, x double")
    out = MeanImputer(columns=["x"]).fit(df).transform(df).orderBy("id").collect()
    assert [r.x for r in out] == [3.0, 4.0, 4.0, 5.0]


def test_every_label_keeps_its_code_when_a_saved_recipe_moves(spark):
    import os

    from sparkscrub.plans import chain_steps, load_recipe, save_recipe
    from sparkscrub.session import fresh_folder

    # Labels that look like settings or quotes are ordinary text.
    df = spark.range(5000).select(F.when(F.col("id") > 2, F.concat(F.lit("k"), "id")).otherwise(F.lit("${spark.app.name}'\\")).alias("k"))
    location = save_recipe(chain_steps(df, [CategoryEncoder(columns=["k"])]), fresh_folder(spark, "recipe")).removeprefix("file:")
    os.rename(location, f"{location}-moved")
    out = load_recipe(f"{location}-moved", spark).transform(df)
    assert out.select("k_index").distinct().count() == 4998 and out.where("k_index = 0").count() == 3


def test_named_auto_treatments(spark):
    from sparkscrub.operators import cast_numeric_strings
    from sparkscrub.plans import auto_clean_urls, auto_fill_missing, auto_split_dates

    # Made-up rows: a key, a link column, a date column, prices as text and numbers as text.
    df = spark.createDataFrame(
        [(1, "https://Shop.example.com/the/red", "03/04/2019", "$1,000", "7"),
         (2, "http://shop.example.com/blue", "2019-05-06", "N/A", "8"),
         (3, None, "bad", "$3,000", "n/a")],
        "id bigint, link string, day string, price string, qty string")
    filled = auto_fill_missing(df, keep=["id"])
    assert filled.schema["id"].dataType.typeName() == "long"
    assert [r.price for r in filled.orderBy("id").collect()] == [1000.0, 2000.0, 3000.0]
    assert [r.link for r in auto_clean_urls(df).orderBy("id").collect()] == ["shop.example.com/red", "shop.example.com/blue", None]
    assert "day_year" in auto_split_dates(df).columns
    assert [r.qty for r in cast_numeric_strings(df.select("id", "qty")).orderBy("id").collect()] == [7.0, 8.0, None]


def test_auto_prepare_awkward_inputs(spark):
    import decimal

    empty = spark.createDataFrame([], "id bigint, s string, x double")
    assert AutoPrepare(keep=["id"]).fit(empty).transform(empty).columns == ["id", "x", "s_index"]
    odd = spark.createDataFrame(
        [(1, decimal.Decimal("1.50"), True, ["x"], "2019-01-02", None),
         (2, decimal.Decimal("2.25"), False, None, "bad", None),
         (3, None, None, [], "03/04/2019", None)],
        "id bigint, `SALE PRICE` decimal(10,2), flag boolean, tags array<string>, `a.b` string, allnull string")
    model = AutoPrepare(keep=["id"]).fit(odd)
    out = model.transform(odd).orderBy("id").collect()
    assert [r["SALE PRICE"] for r in out] == [1.5, 2.25, 1.875]
    assert [r["a.b_year"] for r in out] == [2019, None, 2019]
    roles = {r.column_name: r.role for r in recipe_report(spark, model).collect()}
    assert roles == {"id": "key", "SALE PRICE": "numerical", "flag": "categorical", "tags": "other",
                     "a.b": "datetime", "allnull": "sparse"}


def test_times_of_day_stay_text(spark):
    df = spark.createDataFrame([("11:46:12", "$1,000"), ("08:05:00", "2"), (None, "3")], "at string, price string")
    out = NumberCaster().fit(df).transform(df)
    assert dict(out.dtypes) == {"at": "string", "price": "double"}
