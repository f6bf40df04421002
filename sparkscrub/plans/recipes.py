"""Chaining, saving, loading and reporting fitted recipes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.operators.encode import label_table
from sparkscrub.operators.impute import label_counts
from sparkscrub.operators.skew import observed, one_row
from sparkscrub.plans.stages import (
    VALUES_SCHEMA, EncodeModel, MeanFillModel, ModeFillModel, SelectModel, SkewModel, StateModel,
)

REPORT_SCHEMA = "column_name string, role string, action string, output_column string, fitted_value double"


def chain_steps(df: DataFrame, steps: Sequence) -> PipelineModel:
    """Fit the steps in sequence, each on the previous step's output; a new model each call."""
    return Pipeline(stages=list(steps)).fit(df)


def save_recipe(model: PipelineModel, location: str) -> str:
    """Save a fitted recipe with all its state, label tables included, to a new folder or bucket location."""
    model.write().save(location)
    for i, stage in enumerate(model.stages):
        if isinstance(stage, EncodeModel) and stage.getState().get("table"):
            labels = label_table(SparkSession.active(), stage.getState()["table"])
            labels.write.partitionBy("place").parquet(f"{location}/label-tables/{i}")
    return location


def load_recipe(location: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a fitted recipe as it was saved, into ``spark`` if given; nothing is refitted.

    Label tables are read from ``location``, so the folder may have moved since it was saved.
    """
    reader = PipelineModel.read()
    model = (reader.session(spark) if spark else reader).load(location)
    for i, stage in enumerate(model.stages):
        if isinstance(stage, EncodeModel) and stage.getState().get("table"):
            stage._set(state={**stage.getState(), "table": f"{location}/label-tables/{i}"})
    return model


def recipe_report(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per treated column: role, action, output column and fitted value.

    A recipe fitted by ``AutoPrepare`` reports its per-column ledger; other recipes
    report each stage's treated columns in stage order.
    """
    rows: list[tuple] = []
    for stage in model.stages:
        if isinstance(stage, SelectModel) and stage.ledger():
            rows = [(r["column_name"], r["role"], r["action"], r["output_column"],
                     None if r["fitted_value"] is None else float(r["fitted_value"])) for r in stage.ledger()]
            break
        if isinstance(stage, StateModel):
            rows += [(c, role, action, out, None if v is None else float(v)) for c, role, action, out, v in stage.report_rows()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def apply_recipe(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted recipe to another table with its frozen statistics; starts no job."""
    return model.transform(df)


def fitted_values(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """What a recipe learned, as a table ``column_name, label, value``: means (label ``''``) and the code of every label."""
    tables = [t for s in model.stages if isinstance(s, StateModel) and (t := s.fitted_values(spark)) is not None]
    return reduce(DataFrame.unionByName, tables, spark.createDataFrame([], VALUES_SCHEMA))


def refresh_recipe(model: PipelineModel, batch: DataFrame) -> PipelineModel:
    """A recipe brought up to date with a later batch, without the data it was fitted on.

    Means cover both; labels that are new get the next free codes, and no code changes. Everything else
    (roles, modes, shifts, powers) stays as fitted.
    """
    stages, df = [], batch
    for stage in model.stages:
        stages.append(stage.refreshed(df) if isinstance(stage, StateModel) else stage)
        df = stages[-1].transform(df)
    values = {c: v for s in stages if isinstance(s, StateModel) for c, _, action, _, v in s.report_rows() if action in ("fill_mean", "encode")}
    for i, stage in enumerate(stages):
        if isinstance(stage, SelectModel) and stage.ledger():
            stages[i] = SelectModel({**stage.getState(), "ledger": [{**r, "fitted_value": values.get(r["column_name"], r["fitted_value"])} for r in stage.ledger()]})
    return PipelineModel(stages)


def drift_report(model: PipelineModel, df: DataFrame) -> DataFrame:
    """How far the values of ``df`` fall outside what a recipe was fitted on, for each number and category column.

    Numbers are outside if they are below the lowest fitted one (``floor``), labels if they have no code.
    Values are counted after the recipe's cleaning, before it fills gaps: ``column_name, role, value_count,
    outside_count, outside_share, floor, lowest``.
    """
    spark = df.sparkSession
    filling = (MeanFillModel, ModeFillModel, EncodeModel, SkewModel)
    first = next((i for i, s in enumerate(model.stages) if isinstance(s, filling)), len(model.stages))
    clean = PipelineModel(model.stages[:first]).transform(df)
    floors = {c: low for s in model.stages if isinstance(s, MeanFillModel) for c, low in s.getState().get("lowest", {}).items()}
    sizes = {c: s for s in model.stages if isinstance(s, EncodeModel) for c in s.getState().get("sizes", {})}
    shape = "column_name string, role string, value_count long, outside_count long, outside_share double, floor double, lowest double"
    counts = {}
    if floors:
        counts = one_row(clean, {f"{k}{i}": e for i, (c, low) in enumerate(floors.items()) for k, e in (
            ("n", F.count(observed(clean, c))), ("low", F.min(observed(clean, c))), ("out", F.count_if(observed(clean, c) < F.lit(low).cast("double"))))})
    numbers = [(c, "numerical", n := counts[f"n{i}"], counts[f"out{i}"], counts[f"out{i}"] / n if n else None, low, counts[f"low{i}"])
               for i, (c, low) in enumerate(floors.items())]
    report = spark.createDataFrame(numbers, shape)
    if sizes:
        known = fitted_values(spark, PipelineModel(list(dict.fromkeys(sizes.values())))).select("column_name", "label", F.lit(True).alias("known"))
        found = label_counts(clean, list(sizes), tokens=None).join(known, ["column_name", "label"], "left")
        told = found.groupBy("column_name").agg(F.sum("count").alias("n"), F.sum(F.when(F.col("known").isNull(), F.col("count")).otherwise(0)).alias("out"))
        names = spark.createDataFrame([(c,) for c in sizes], "column_name string")
        labels = names.join(told, "column_name", "left").select(
            "column_name", F.lit("categorical").alias("role"), F.coalesce("n", F.lit(0)).alias("value_count"), F.coalesce("out", F.lit(0)).alias("outside_count"),
            (F.col("out") / F.col("n")).alias("outside_share"), F.lit(None).cast("double").alias("floor"), F.lit(None).cast("double").alias("lowest"))
        report = report.unionByName(labels)
    return report


def auto_prepare(df: DataFrame, **settings) -> PipelineModel:
    """Fit the full preparation recipe (see ``AutoPrepare`` for the settings)."""
    from sparkscrub.plans.auto import AutoPrepare

    return AutoPrepare(**settings).fit(df)


def auto_clean_urls(df: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find text columns holding web addresses and reduce each value to a grouping key."""
    from sparkscrub.plans.estimators import UrlCleaner

    return UrlCleaner(min_share=min_share).fit(df).transform(df)


def auto_split_dates(df: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find date columns and replace each with seven integer parts."""
    from sparkscrub.plans.estimators import DateSplitter

    return DateSplitter(min_share=min_share).fit(df).transform(df)


def auto_fill_missing(df: DataFrame, keep: Sequence[str] = (), exclude: Sequence[str] | None = None) -> DataFrame:
    """Missing tokens to NULL everywhere; numeric-looking columns to double and mean-filled.

    ``keep`` columns (keys) are left alone; date columns, found automatically unless
    ``exclude`` names them, are never read as numbers.
    """
    from sparkscrub.operators.columns import flagged_names
    from sparkscrub.operators.profile import detect_datetime_columns
    from sparkscrub.plans.estimators import MeanImputer, MissingTokens, NumberCaster

    features = [c for c in df.columns if c not in set(keep)]
    dates = flagged_names(detect_datetime_columns(df, features)) if exclude is None else list(exclude)
    model = chain_steps(df, [MissingTokens(columns=features), NumberCaster(columns=features, exclude=dates),
                             MeanImputer(columns=features)])
    return model.transform(df)


def auto_reduce_skew(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 0.7) -> DataFrame:
    """Find skewed numeric columns and de-skew them: log for right skew, Box-Cox for left."""
    from sparkscrub.plans.estimators import SkewReducer

    return SkewReducer(columns=None if columns is None else list(columns), threshold=threshold).fit(df).transform(df)


def auto_correct_spelling(df: DataFrame, columns: Sequence[str], dictionary: DataFrame) -> DataFrame:
    """Correct the named text columns against one dictionary table shared by all of them."""
    from sparkscrub.operators.spelling import correct_spelling

    return correct_spelling(df, columns, dictionary)
