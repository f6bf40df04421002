"""Fitted recipe stages.

Every stage is a ``pyspark.ml`` Model whose whole fitted state is one JSON-serialisable
``state`` Param, so a fitted ``PipelineModel`` of these stages saves and loads with
all its statistics and is never refitted. ``transform`` builds projections only: it
starts no Spark job, and it works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions import (
    DEFAULT_MISSING_TOKENS, clean_number, clean_url, is_missing, null_if_missing, parse_number, qcol,
)
from sparkscrub.operators.dates import split_datetime
from sparkscrub.operators.encode import extend_labels, index_with_labels, label_table
from sparkscrub.operators.impute import column_moments, label_counts
from sparkscrub.operators.skew import observed, skew_expression
from sparkscrub.session import fresh_folder

VALUES_SCHEMA = "column_name string, label string, value double"


class _HasState(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON-serialisable data", typeConverter=TypeConverters.identity)

    def getState(self) -> dict:
        return self.getOrDefault(self.state)


class StateModel(Model, _HasState, DefaultParamsReadable, DefaultParamsWritable):
    """Base class: a fitted stage whose state is a dict."""

    def __init__(self, state: dict | None = None):
        super().__init__()
        self._setDefault(state={})
        if state is not None:
            self._set(state=state)

    def report_rows(self) -> list[tuple]:
        """(column_name, role, action, output_column, fitted_value) for each treated column."""
        return []

    def refreshed(self, df: DataFrame) -> "StateModel":
        """This stage brought up to date with a later batch; stages that keep nothing to merge stay as they are."""
        return self

    def fitted_values(self, spark: SparkSession) -> DataFrame | None:
        """``column_name, label, value`` of what the stage learned from the data, if that is a table."""
        return None

    def _replace(self, df: DataFrame, new: dict) -> DataFrame:
        return df.select(*[new[c].alias(c) if c in new else qcol(c) for c in df.columns])


class _HasConfig(Params):
    config = Param(Params._dummy(), "config", "settings as JSON-serialisable data", typeConverter=TypeConverters.identity)

    def getConfig(self) -> dict:
        return self.getOrDefault(self.config)


class ConfigEstimator(Estimator, _HasConfig, DefaultParamsReadable, DefaultParamsWritable):
    """Base class: an estimator whose settings are a dict; ``fit`` returns a new model each time."""

    defaults: dict = {}

    def __init__(self, **config):
        super().__init__()
        self._setDefault(config=dict(self.defaults))
        self._set(config={**self.defaults, **config})


# ---------------------------------------------------------------- fitted stages


class NullTokensModel(StateModel):
    """Missing-value tokens in text and NaN in floating columns become NULL."""

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.getState()
        tokens = s.get("tokens", list(DEFAULT_MISSING_TOKENS))
        types = {f.name: f.dataType for f in df.schema.fields}
        return self._replace(df, {c: null_if_missing(qcol(c), types[c], tokens) for c in s.get("columns", []) if c in types})

    def report_rows(self):
        return [(c, None, "null_tokens", c, None) for c in self.getState().get("columns", [])]


class DropModel(StateModel):
    """Removes columns; ``reasons`` says why each was dropped."""

    def _transform(self, df: DataFrame) -> DataFrame:
        drop = set(self.getState().get("columns", []))
        return df.select(*[qcol(c) for c in df.columns if c not in drop])

    def report_rows(self):
        reasons = self.getState().get("reasons", {})
        return [(c, reasons.get(c), "drop", None, None) for c in self.getState().get("columns", [])]


class SplitDatesModel(StateModel):
    """Replaces each date column with seven integer parts."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return split_datetime(df, [c for c in self.getState().get("columns", []) if c in df.columns])

    def report_rows(self):
        return [(c, "datetime", "split_datetime", f"{c}_year", None) for c in self.getState().get("columns", [])]


class UrlKeyModel(StateModel):
    """Reduces web addresses to host-and-keywords keys, in place."""

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.getState()
        return self._replace(df, {c: clean_url(qcol(c), s.get("base_url")) for c in s.get("columns", []) if c in df.columns})

    def report_rows(self):
        return [(c, "url", "clean_url", c, None) for c in self.getState().get("columns", [])]


class NumberCastModel(StateModel):
    """Numbers to double: ``widen`` numeric types, ``clean`` dirty text, ``plain`` plain-number text."""

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.getState()
        new = {}
        for c in s.get("widen", []):
            new[c] = observed(df, c)
        for c in s.get("clean", []):
            new[c] = clean_number(qcol(c))
        for c in s.get("plain", []):
            new[c] = parse_number(F.trim(qcol(c).cast("string")))
        return self._replace(df, {c: e for c, e in new.items() if c in df.columns})

    def report_rows(self):
        s = self.getState()
        return ([(c, "numerical", "to_double", c, None) for c in s.get("widen", [])]
                + [(c, "numerical", "clean_numeric", c, None) for c in s.get("clean", [])]
                + [(c, "label", "to_double", c, None) for c in s.get("plain", [])])


class MeanFillModel(StateModel):
    """Casts to double and fills NULL and NaN with the fitted mean.

    How many values a mean comes from is kept too, so that later batches can be merged into it.
    """

    @classmethod
    def of(cls, moments: dict[str, dict]) -> "MeanFillModel":
        return cls({"means": {c: m["mean"] for c, m in moments.items()}, "counts": {c: m["count"] for c, m in moments.items()},
                    "lowest": {c: m["min"] for c, m in moments.items()}})

    def refreshed(self, df: DataFrame) -> "MeanFillModel":
        state = self.getState()
        if "counts" not in state:
            raise ValueError("the recipe was saved without the number of values behind its means, so it can't be refreshed")
        merged = {}
        for c, new in column_moments(df, [c for c in state["means"] if c in df.columns]).items():
            old = {"mean": state["means"][c], "count": state["counts"][c] or 0, "min": state["lowest"][c]}
            both = [m for m in (old, new) if m["count"]]
            count = sum(m["count"] for m in both)
            merged[c] = {"mean": sum(m["mean"] * (m["count"] / count) for m in both) if both else None, "count": count,
                         "min": min((m["min"] for m in both), default=None)}
        model = MeanFillModel.of(merged)
        return MeanFillModel({k: {**state[k], **model.getState()[k]} for k in ("means", "counts", "lowest")})

    def fitted_values(self, spark: SparkSession) -> DataFrame:
        rows = [(c, "", None if m is None else float(m)) for c, m in self.getState().get("means", {}).items()]
        return spark.createDataFrame(rows, VALUES_SCHEMA)

    def _transform(self, df: DataFrame) -> DataFrame:
        means = self.getState().get("means", {})
        return self._replace(df, {
            c: F.coalesce(observed(df, c), F.lit(m).cast("double")) for c, m in means.items() if c in df.columns
        })

    def report_rows(self):
        return [(c, "numerical", "fill_mean", c, m) for c, m in self.getState().get("means", {}).items()]


class SkewModel(StateModel):
    """Frozen de-skewing per column: log or Box-Cox with fitted shift, power and floor."""

    def _transform(self, df: DataFrame) -> DataFrame:
        steps = self.getState().get("steps", {})
        return self._replace(df, {
            c: skew_expression(observed(df, c), st) for c, st in steps.items() if c in df.columns and st["method"] != "none"
        })

    def report_rows(self):
        rows = []
        for c, st in self.getState().get("steps", {}).items():
            if st["method"] == "none":
                continue
            rows.append((c, "numerical", st["method"], c, st["lambda"] if st["method"] == "boxcox" else st["shift"]))
        return rows


class ModeFillModel(StateModel):
    """Fills missing categorical cells with the fitted mode."""

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.getState()
        tokens = s.get("tokens", list(DEFAULT_MISSING_TOKENS))
        types = {f.name: f.dataType for f in df.schema.fields}
        return self._replace(df, {
            c: F.when(is_missing(qcol(c), types[c], tokens), F.lit(m)).otherwise(qcol(c))
            for c, m in s.get("modes", {}).items() if c in types and m is not None
        })

    def report_rows(self):
        return [(c, "categorical", "fill_mode", c, None) for c in self.getState().get("modes", {})]


class EncodeModel(StateModel):
    """Replaces each category column with ``<c>_index``: the rank of its label by frequency.

    Every label of the training data has its code, in a Parquet table that is saved with the recipe.
    """

    def refreshed(self, df: DataFrame) -> "EncodeModel":
        state = self.getState()
        columns = [c for c in state.get("sizes", {}) if c in df.columns]
        return EncodeModel(extend_labels(state, label_counts(df, columns, tokens=None), fresh_folder(df.sparkSession, "labels"))) if columns else self

    def fitted_values(self, spark: SparkSession) -> DataFrame | None:
        state = self.getState()
        if not state.get("sizes"):
            return None
        name = F.element_at(F.array(*map(F.lit, state["sizes"])), F.col("place"))
        return label_table(spark, state["table"]).select(name.alias("column_name"), "label", F.col("code").alias("value"))

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self.getState()
        return index_with_labels(df, state, drop_source=not state.get("keep_source", False)) if state.get("sizes") else df

    def report_rows(self):
        return [(c, "categorical", "encode", f"{c}_index", float(n)) for c, n in self.getState().get("sizes", {}).items()]


def _flags(held: Column, known: Column) -> Column:
    """For each known text, 1 if a list holds it, else 0."""
    return F.transform(known, lambda text: F.array_contains(held, text).cast("int"))


def _hashed_to(held: Column, place: int, places: int) -> Column:
    """How many distinct texts of a list are hashed to ``place``."""
    return F.size(F.filter(F.array_distinct(held), lambda text: F.pmod(F.xxhash64(text), F.lit(places)) == place))


def _texts(c: str) -> Column:
    return F.coalesce(F.filter(qcol(c), lambda text: text.isNotNull()), F.array().cast("array<string>"))


class NestedModel(StateModel):
    """Adds numbers from nested columns: ``<c>_<field>``, and ``<c>_flags`` and ``<c>_unseen`` or ``<c>_0``, ``<c>_1`` and so on.

    The nested columns themselves stay.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self.getState()
        new = []
        for name, (c, field) in state.get("fields", {}).items():
            value = qcol(c)[field].cast("double")
            new.append(F.coalesce(F.when(~F.isnan(value), value), F.lit(state["means"][name]).cast("double")).alias(name))
        for c, texts in state.get("texts", {}).items():
            known = F.array(*map(F.lit, texts)).cast("array<string>")
            new += [_flags(_texts(c), known).alias(f"{c}_flags"), F.size(F.array_except(_texts(c), known)).alias(f"{c}_unseen")]
        for c, places in state.get("hashed", {}).items():
            new += [_hashed_to(_texts(c), i, places).alias(f"{c}_{i}") for i in range(places)]
        return df.select("*", *new)

    def outputs(self) -> dict[str, list[str]]:
        """The new columns that each nested column gives."""
        state, out = self.getState(), {}
        for name, (c, _) in state.get("fields", {}).items():
            out.setdefault(c, []).append(name)
        return (out | {c: [f"{c}_flags", f"{c}_unseen"] for c in state.get("texts", {})}
                | {c: [f"{c}_{i}" for i in range(places)] for c, places in state.get("hashed", {}).items()})

    def report_rows(self):
        return [(c, "other", "nested_features", ",".join(names), None) for c, names in self.outputs().items()]


class SelectModel(StateModel):
    """Final column order; also carries the recipe's per-column ledger."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[qcol(c) for c in self.getState().get("columns", [])])

    def ledger(self) -> list[dict]:
        return self.getState().get("ledger", [])


class SpellingModel(StateModel):
    """Corrects text columns against a dictionary table stored as Parquet when the recipe was
    fitted; the stage keeps its location and longest word, so applying it starts no job."""

    def _transform(self, df: DataFrame) -> DataFrame:
        from sparkscrub.operators.spelling import correct_spelling

        s = self.getState()
        dictionary = df.sparkSession.read.schema("word string, freq bigint").parquet(s["dictionary"])
        cols = [c for c in s.get("columns", []) if c in df.columns]
        return correct_spelling(df, cols, dictionary, s.get("max_distance", 2), s.get("longest"))

    def report_rows(self):
        return [(c, "text", "correct_spelling", c, None) for c in self.getState().get("columns", [])]
