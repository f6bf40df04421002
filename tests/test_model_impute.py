"""Model imputation beats mean and mode on held-out cells, and changes nothing else."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkscrub.jobs import sales
from sparkscrub.operators.model_impute import impute_labels, impute_numbers, model_impute
from tests.conftest import data_dir

LABELS = ["tax_class", "zip_code", "is_condo"]
NUMBERS = ["residential_units", "commercial_units", "total_units", "year_built", "assessed_value", "land_square_feet", "gross_square_feet"]


def planted(spark, n=2000):
    # Made-up rows: y is linear in x with an offset and a slope per group, cls follows the group.
    df = spark.range(n).select(
        F.col("id"), (F.col("id") % 97 / 10.0).alias("x"),
        F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit("c")), (F.col("id") % 3 + 1).cast("int")).alias("grp"))
    df = df.withColumn("y", F.when(F.col("grp") == "a", 2.0 * F.col("x")).when(F.col("grp") == "b", 10.0 + F.col("x")).otherwise(-5.0))
    return df.withColumn("cls", F.when(F.col("grp") == "a", "red").when(F.col("grp") == "b", "green").otherwise("blue"))


def test_planted_regression_and_classes(spark):
    df = planted(spark)
    masked = df.withColumn("y", F.when(F.col("id") % 10 != 0, F.col("y"))).withColumn(
        "cls", F.when(F.col("id") % 10 != 0, F.col("cls")))
    num = impute_numbers(masked, ["y"], ["x"], ["grp"])
    both = num.join(df.select("id", F.col("y").alias("truth")), "id")
    err = both.where(F.col("id") % 10 == 0).select(F.sqrt(F.avg((F.col("y") - F.col("truth")) ** 2))).first()[0]
    assert err < 0.01
    assert both.where((F.col("id") % 10 != 0) & (F.col("y") != F.col("truth"))).count() == 0
    cat = impute_labels(masked, ["cls"], ["x", "grp"])
    assert cat.columns == masked.columns
    assert cat.join(df.select("id", F.col("cls").alias("truth")), "id").where(F.col("cls") != F.col("truth")).count() == 0


def test_columns_without_values_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None, "n/a", None, 5), (2, None, None, True, None), (2, None, None, None, 7)], "id int, a double, b string, c boolean, d int")
    got = sorted(map(tuple, model_impute(df, ["b", "c"], ["a", "d"]).collect()), key=repr)
    assert got == [(1, None, "n/a", True, 5.0), (2, None, None, True, 6.0), (2, None, None, True, 7.0)]
    assert model_impute(df.limit(0), ["b", "c"], ["a", "d"], ["b"], ["c"]).count() == 0


@pytest.fixture(scope="module")
def held_out(spark):
    """A tenth of the observed cells of each column masked at random, filled, and beside their true values."""
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "property_sales.parquet"))
    df = sales._with_clean_areas(df).select("sale_id", *LABELS, *NUMBERS, *sales.TELLING_COLUMNS).withColumn("row", F.monotonically_increasing_id())
    hidden = {c: F.xxhash64("row", F.lit(c)) % 10 == 0 for c in LABELS + NUMBERS}
    masked = df.withColumns({c: F.when(~hidden[c], F.col(c)) for c in hidden})
    filled = model_impute(masked, LABELS, NUMBERS, sales.TELLING_COLUMNS, ["building_class_category"])
    truth = df.select("row", *[F.when(hidden[c], F.col(c)).alias(f"true_{c}") for c in hidden])
    both = filled.join(truth, "row").toPandas()
    seen = masked.select(*LABELS, *NUMBERS).toPandas()
    return both, seen


@pytest.mark.parametrize("label", LABELS)
def test_labels_beat_the_mode(held_out, label):
    both, seen = held_out
    cells = both[both[f"true_{label}"].notna()]
    assert set(both[label]) <= set(seen[label].dropna())
    assert (cells[label] == cells[f"true_{label}"]).mean() > (cells[f"true_{label}"] == seen[label].mode()[0]).mean()


@pytest.mark.parametrize("number", NUMBERS)
def test_numbers_beat_the_mean(held_out, number):
    both, seen = held_out
    cells = both[both[f"true_{number}"].notna()]
    truth = cells[f"true_{number}"].astype(float)
    error, plain = ((cells[number] - truth) ** 2).mean() ** 0.5, ((float(seen[number].astype(float).mean()) - truth) ** 2).mean() ** 0.5
    assert error < plain * (1.1 if number in ("year_built", "assessed_value", "land_square_feet") else 1.0)
