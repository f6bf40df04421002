"""Column profiles of periods, stored as small sketches and merged to longer periods without the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import DEFAULT_MISSING_TOKENS, is_missing, qcol
from sparkscrub.functions.columns import is_numeric
from sparkscrub.operators.skew import observed

#: Size of the sketches: distinct counts err by about 0.8%, ranks of quantiles by about 0.4%.
DISTINCT_SIZE, QUANTILE_SIZE = 14, 800


def period_profiles(df: DataFrame, period: Column, columns: Sequence[str], numbers: dict[str, Column] | None = None,
                    tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """One mergeable profile for each period and column: row and missing counts, a distinct and a quantile sketch.

    Numeric columns get quantiles, and those in ``numbers``, which says how to read them. The columns are
    stacked into rows that are sketched where they lie, so only sketches are sent.
    """
    numbers = numbers or {}
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = []
    for c in columns:
        number = numbers[c] if c in numbers else observed(df, c) if is_numeric(types[c]) else F.lit(None)
        cells.append(F.struct(F.lit(c).alias("column_name"), is_missing(qcol(c), types[c], tokens).alias("missing"),
                              qcol(c).cast("string").alias("value"), number.cast("double").alias("number")))
    stacked = df.select(period.alias("period"), F.inline(F.array(*cells)))
    return stacked.groupBy("period", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if("missing").alias("missing_count"),
        F.hll_sketch_agg("value", F.lit(DISTINCT_SIZE)).alias("values"), F.count("number").alias("number_count"),
        F.kll_sketch_agg_double("number", F.lit(QUANTILE_SIZE)).alias("numbers"))


def merge_profiles(profiles: DataFrame, period: Column) -> DataFrame:
    """Profiles of longer periods, from those of the shorter ones that ``period`` maps to them."""
    return profiles.withColumn("period", period).groupBy("period", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("missing_count").alias("missing_count"), F.hll_union_agg("values").alias("values"),
        F.sum("number_count").alias("number_count"), F.kll_merge_agg_double("numbers").alias("numbers"))


def read_profiles(profiles: DataFrame) -> DataFrame:
    """``period, column_name, row_count, missing_count, distinct_estimate, median_estimate`` of stored profiles."""
    median = F.when(F.col("number_count") > 0, F.kll_sketch_get_quantile_double("numbers", F.lit(0.5)))
    return profiles.select("period", "column_name", "row_count", "missing_count", F.hll_sketch_estimate("values").cast("double").alias("distinct_estimate"),
                           median.alias("median_estimate"))
