"""Statistics of number columns that decide how they are de-skewed."""

from __future__ import annotations

from sparkscrub.operators.skew import boxcox_lambdas, numeric_summary


def test_boxcox_power_does_not_depend_on_the_unit(spark):
    rows = [(i ** 0.1, i ** 0.1 * 1e70) for i in range(1, 201)]
    df = spark.createDataFrame(rows, "small double, large double")
    assert boxcox_lambdas(df, {"small": 0.0, "large": 0.0}) == {"small": 5.0, "large": 5.0}


def test_least_distinct_count_never_passes_the_true_one(spark):
    rows = [(float(i % 40), float(i), -0.0 if i % 2 else 0.0, None) for i in range(2000)]
    df = spark.createDataFrame(rows, "few double, many double, zero double, none double")
    least = {c: s["least_distinct"] for c, s in numeric_summary(df, df.columns).items()}
    assert 30 <= least["few"] <= 40 and 50 < least["many"] <= 256
    assert least["zero"] == 1 and least["none"] == 0
