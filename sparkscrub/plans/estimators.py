"""Estimators for one treatment each. ``fit`` runs the detection and statistics jobs
(one wide aggregate per batch of columns) and returns a new fitted stage; chaining
them in a ``pyspark.ml.Pipeline`` fits each on the previous stage's output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import DEFAULT_MISSING_TOKENS, qcol
from sparkscrub.functions.columns import is_floating, is_numeric, is_string, is_temporal
from sparkscrub.functions.dates import TIME_OF_DAY
from sparkscrub.operators.columns import flagged_names
from sparkscrub.operators.encode import fit_labels
from sparkscrub.operators.impute import column_means, column_modes, column_moments, label_counts
from sparkscrub.operators.profile import (
    constant_flags, detect_datetime_columns, detect_dirty_numeric, detect_skewed_columns, detect_url_columns, profile_missing,
)
from sparkscrub.operators.skew import fit_skew, minimums, shift_for
from sparkscrub.plans.stages import (
    ConfigEstimator, DropModel, EncodeModel, MeanFillModel, ModeFillModel, NestedModel, NullTokensModel, NumberCastModel, SkewModel,
    SplitDatesModel, UrlKeyModel,
)
from sparkscrub.session import fresh_folder


def _chosen(df: DataFrame, cfg: dict, keep) -> list[str]:
    cols = cfg.get("columns")
    names = df.columns if cols is None else cols
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in names if c in types and keep(types[c])]


class MissingTokens(ConfigEstimator):
    """Replace missing-value tokens and NaN with NULL (no statistics to learn)."""

    defaults = {"columns": None, "tokens": list(DEFAULT_MISSING_TOKENS)}

    def _fit(self, df: DataFrame) -> NullTokensModel:
        cfg = self.getConfig()
        cols = _chosen(df, cfg, lambda dt: is_string(dt) or is_floating(dt))
        return NullTokensModel({"columns": cols, "tokens": cfg["tokens"]})


class SparseColumnDropper(ConfigEstimator):
    """Drop columns at least ``threshold`` percent missing."""

    defaults = {"threshold": 80.0, "columns": None, "tokens": list(DEFAULT_MISSING_TOKENS)}

    def _fit(self, df: DataFrame) -> DropModel:
        cfg = self.getConfig()
        names = flagged_names(profile_missing(df, cfg["threshold"], cfg["columns"], cfg["tokens"]))
        return DropModel({"columns": names, "reasons": {c: "sparse" for c in names}})


class ConstantColumnDropper(ConfigEstimator):
    """Drop columns with exactly one distinct non-NULL value."""

    defaults = {"columns": None}

    def _fit(self, df: DataFrame) -> DropModel:
        names = flagged_names(constant_flags(df, self.getConfig()["columns"]))
        return DropModel({"columns": names, "reasons": {c: "constant" for c in names}})


class UrlCleaner(ConfigEstimator):
    """Find text columns holding web addresses and reduce them to grouping keys."""

    defaults = {"min_share": 0.5, "columns": None, "base_url": None}

    def _fit(self, df: DataFrame) -> UrlKeyModel:
        cfg = self.getConfig()
        names = flagged_names(detect_url_columns(df, cfg["columns"], cfg["min_share"]))
        return UrlKeyModel({"columns": names, "base_url": cfg["base_url"]})


class DateSplitter(ConfigEstimator):
    """Find date columns (temporal types, or text that mostly parses as dates) and split them."""

    defaults = {"min_share": 0.5, "columns": None}

    def _fit(self, df: DataFrame) -> SplitDatesModel:
        cfg = self.getConfig()
        names = flagged_names(detect_datetime_columns(df, cfg["columns"], cfg["min_share"]))
        return SplitDatesModel({"columns": [c for c in df.columns if c in set(names)]})


class NumberCaster(ConfigEstimator):
    """Numeric types to double; text that is more than ``min_share`` numbers once stripped is cleaned.

    Columns in which most values are times of day, such as 11:46:12, stay text.
    """

    defaults = {"min_share": 0.95, "columns": None, "exclude": []}

    def _fit(self, df: DataFrame) -> NumberCastModel:
        cfg = self.getConfig()
        flags = set(flagged_names(detect_dirty_numeric(df, cfg["columns"], cfg["exclude"], cfg["min_share"])))
        types = {f.name: f.dataType for f in df.schema.fields}
        widen = [c for c in df.columns if c in flags and is_numeric(types[c])]
        clean = [c for c in df.columns if c in flags and is_string(types[c])]
        if clean:
            times = df.agg(*[(2 * F.count_if(qcol(c).rlike(TIME_OF_DAY)) > F.count(qcol(c))).alias(f"t{i}") for i, c in enumerate(clean)]).first()
            clean = [c for c, is_time in zip(clean, times, strict=True) if not is_time]
        return NumberCastModel({"widen": widen, "clean": clean})


class MeanImputer(ConfigEstimator):
    """Fill numeric gaps with the mean of observed values (doubles, never truncated)."""

    defaults = {"columns": None}

    def _fit(self, df: DataFrame) -> MeanFillModel:
        return MeanFillModel.of(column_moments(df, _chosen(df, self.getConfig(), is_numeric)))


class NestedFeatures(ConfigEstimator):
    """Turn nested columns into numbers: fields of structs, and a flag for each distinct text in lists.

    Which columns are nested is read from the table itself. The means of the fields and the lists of
    texts are frozen; later texts that are in no list are only counted. With ``hashed``, texts are dealt to
    so many counters by a hash instead, which suits lists of any number of different texts.
    """

    defaults = {"columns": None, "hashed": 0}

    def _fit(self, df: DataFrame) -> NestedModel:
        fields, lists = {}, []
        for c in _chosen(df, self.getConfig(), lambda dt: dt.typeName() in ("struct", "array")):
            kind = df.schema[c].dataType
            if kind.typeName() == "struct":
                fields |= {f"{c}_{f.name}": [c, f.name] for f in kind.fields if is_numeric(f.dataType)}
            elif is_string(kind.elementType):
                lists.append(c)
        means = column_means(df.select(*[qcol(c)[f].alias(name) for name, (c, f) in fields.items()]), list(fields)) if fields else {}
        hashed = self.getConfig()["hashed"]
        texts = {c: [] for c in lists if not hashed}
        if texts:
            cells = F.array(*[F.struct(F.lit(c).alias("name"), qcol(c).alias("texts")) for c in lists])
            found = df.select(F.inline(cells)).select("name", F.explode("texts").alias("text")).where("text is not null").distinct()
            for row in found.collect():
                texts[row["name"]].append(row["text"])
        return NestedModel({"fields": fields, "means": means, "texts": {c: sorted(t) for c, t in texts.items()},
                            "hashed": {c: hashed for c in lists if hashed}})


class SkewReducer(ConfigEstimator):
    """De-skew numeric columns: log above ``threshold`` skewness, Box-Cox below minus it.

    With ``detect`` only columns with more than ``min_distinct`` distinct values are treated.
    """

    defaults = {"threshold": 0.7, "columns": None, "detect": True, "min_distinct": 50}

    def _fit(self, df: DataFrame) -> SkewModel:
        cfg = self.getConfig()
        cols = _chosen(df, cfg, is_numeric)
        if cfg["detect"]:
            cols = flagged_names(detect_skewed_columns(df, cols, cfg["threshold"], cfg["min_distinct"]))
        return SkewModel({"steps": fit_skew(df, cols, cfg["threshold"])})


class ModeImputer(ConfigEstimator):
    """Fill missing categorical cells with the column's most frequent value."""

    defaults = {"columns": None, "tokens": list(DEFAULT_MISSING_TOKENS)}

    def _fit(self, df: DataFrame) -> ModeFillModel:
        cfg = self.getConfig()
        cols = _chosen(df, cfg, lambda dt: is_string(dt) or not (is_numeric(dt) or is_temporal(dt)))
        return ModeFillModel({"modes": column_modes(df, cols, cfg["tokens"]), "tokens": cfg["tokens"]})


class CategoryEncoder(ConfigEstimator):
    """Frequency-ranked codes per category column; NULL and unseen labels get the label count."""

    defaults = {"columns": None, "keep_source": False}

    def _fit(self, df: DataFrame) -> EncodeModel:
        cfg = self.getConfig()
        cols = _chosen(df, cfg, lambda dt: not (is_numeric(dt) or is_temporal(dt)))
        if not cols:
            return EncodeModel({})
        fitted = fit_labels(label_counts(df, cols, tokens=None), cols, fresh_folder(df.sparkSession, "labels"))
        return EncodeModel({**fitted, "keep_source": cfg["keep_source"]})


class ShiftLog(ConfigEstimator):
    """Natural log after shifting to positive: the shift and a floor (the smallest shifted
    training value, which later values at or below zero are raised to) are frozen at fit."""

    defaults = {"columns": None, "digits": 3}

    def _fit(self, df: DataFrame) -> SkewModel:
        cols = _chosen(df, self.getConfig(), is_numeric)
        mins = minimums(df, cols)
        steps = {}
        for c in cols:
            shift = shift_for(mins[c])
            steps[c] = {"method": "log", "shift": shift, "floor": None if mins[c] is None else mins[c] + shift,
                        "lambda": None, "skewness": None}
        return SkewModel({"steps": steps})


class SpellingCorrector(ConfigEstimator):
    """Correct the named text columns against a dictionary of (word, freq).

    ``fit`` takes the dictionary given to the constructor, or learns one from the columns
    (words making up at least ``min_share`` of their tokens), writes it as Parquet to
    ``location`` (by default a new folder beside the session's checkpoints) and returns
    a stage that reads it from there.
    """

    defaults = {"columns": [], "min_share": 0.02, "max_distance": 2, "location": None}

    def __init__(self, dictionary: DataFrame | None = None, **config):
        super().__init__(**config)
        self._dictionary = dictionary

    def _fit(self, df: DataFrame) -> "SpellingModel":
        from pyspark.sql import functions as F

        from sparkscrub.operators.spelling import learn_dictionary, longest_word
        from sparkscrub.plans.stages import SpellingModel
        from sparkscrub.session import fresh_folder

        cfg = self.getConfig()
        if self._dictionary is not None:
            words = self._dictionary.select(F.col("word").cast("string"), F.col("freq").cast("bigint"))
        else:
            stacked = df.select(F.explode(F.array(*[F.col(f"`{c}`").cast("string") for c in cfg["columns"]])).alias("text"))
            words = learn_dictionary(stacked, "text", cfg["min_share"])
        location = cfg["location"] or fresh_folder(df.sparkSession, "dictionary")
        words.write.mode("errorifexists").parquet(location)
        stored = df.sparkSession.read.parquet(location)
        return SpellingModel({"columns": list(cfg["columns"]), "dictionary": location,
                              "longest": longest_word(stored), "max_distance": cfg["max_distance"]})
