"""``AutoPrepare``: dirty table in, all-numeric table out, as one fitted recipe.

Fitting takes a few wide passes, each collecting only per-column statistics and
bounded label lists:

1. One aggregate over the raw table: missing counts, non-missing min and max, and for
   text the shares that look like web addresses, dates or numbers. Each column gets
   the first role that fits: sparse, datetime, constant, url, numerical, categorical.
   Times of day such as 12:30:00 never count as numbers.
2. One aggregate over the cast numbers: mean, minimum, skewness and a least distinct
   count. Exact distinct counts are taken only for skewed columns whose least count
   does not pass the distinct-value limit, and a Box-Cox power only for left-skewed
   columns.
3. One grouped count over the category columns gives both the modes and the
   frequency ranks used for encoding.

The result is a ``PipelineModel``: turn nested columns into numbers, normalise tokens, drop sparse and constant columns,
split dates, clean web addresses, cast numbers, fill with means, de-skew, fill
categories with modes, encode them, and select set-aside columns, numbers, date parts
and codes in that order. Every statistic is frozen; applying it runs no job.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import DEFAULT_MISSING_TOKENS
from sparkscrub.functions.columns import is_floating, is_numeric, is_string, is_temporal, role_of_type
from sparkscrub.functions.dates import DATE_PART_SUFFIXES
from sparkscrub.operators.encode import fit_labels, most_frequent
from sparkscrub.operators.impute import label_counts
from sparkscrub.operators.profile import cell_measures, examined_cells
from sparkscrub.operators.skew import boxcox_lambdas, exact_distinct, numeric_summary, shift_for
from sparkscrub.plans.estimators import NestedFeatures
from sparkscrub.plans.stages import (
    ConfigEstimator, DropModel, EncodeModel, MeanFillModel, ModeFillModel, NestedModel, NullTokensModel, NumberCastModel, SelectModel,
    SkewModel, SplitDatesModel, UrlKeyModel,
)
from sparkscrub.session import fresh_folder


#: Columns of numbers that a list of texts becomes.
LIST_COUNTERS = 8


class AutoPrepare(ConfigEstimator):
    """Profile, decide and fit a full preparation recipe in a few passes.

    Settings: ``keep`` (key columns passed through untouched), ``label`` (target, cast to
    double and exempt from treatment), ``sparse_threshold`` (percent missing that drops a
    column), ``min_share`` (share of values that makes a text column dates or web
    addresses), ``numeric_share`` (share that makes it numbers), ``skew_threshold``,
    ``min_distinct`` (distinct values needed before de-skewing),
    ``fill_categories`` (fill missing categories with the mode, else give them their own
    code), ``tokens`` (missing-value tokens).
    """

    defaults = {
        "keep": [], "label": None, "sparse_threshold": 60.0, "min_share": 0.5, "numeric_share": 0.95,
        "skew_threshold": 0.7, "min_distinct": 50, "fill_categories": True,
        "tokens": list(DEFAULT_MISSING_TOKENS),
    }

    def _fit(self, df: DataFrame) -> PipelineModel:
        cfg = self.getConfig()
        tokens = cfg["tokens"]
        types = {f.name: f.dataType for f in df.schema.fields}
        label = cfg["label"]
        keep = [c for c in df.columns if c in set(cfg["keep"])]
        aside = set(keep) | ({label} if label else set())
        work = [c for c in df.columns if c not in aside and role_of_type(types[c]) != "other"]
        others = [c for c in df.columns if c not in aside and role_of_type(types[c]) == "other"]

        roles = self._first_pass(df, work, types, cfg)
        by_role = {r: [c for c in work if roles[c] == r] for r in ("sparse", "constant", "datetime", "url", "numerical", "categorical")}
        widen = [c for c in by_role["numerical"] if is_numeric(types[c])]
        clean = [c for c in by_role["numerical"] if is_string(types[c])]
        cats = [c for c in work if roles[c] in ("url", "categorical")]

        nested = NestedFeatures(columns=others, hashed=LIST_COUNTERS).fit(df) if others else NestedModel({})
        stages = [
            nested,
            NullTokensModel({"columns": [c for c in work if is_string(types[c]) or is_floating(types[c])], "tokens": tokens}),
            DropModel({"columns": by_role["sparse"] + by_role["constant"] + others,
                       "reasons": {**{c: "sparse" for c in by_role["sparse"]}, **{c: "constant" for c in by_role["constant"]},
                                   **{c: "other" for c in others}}}),
            SplitDatesModel({"columns": by_role["datetime"]}),
            UrlKeyModel({"columns": by_role["url"], "base_url": None}),
            NullTokensModel({"columns": by_role["url"], "tokens": tokens}),
            NumberCastModel({"widen": widen, "clean": clean, "plain": [label] if label else []}),
        ]
        staged = PipelineModel(stages).transform(df)

        numbers = [c for c in work if roles[c] == "numerical"]
        means, steps = self._numeric_pass(staged, numbers, cfg)
        stages.append(MeanFillModel.of(means))
        stages.append(SkewModel({"steps": steps}))

        labels = fit_labels(label_counts(staged, cats, tokens=None), cats, fresh_folder(df.sparkSession, "labels")) if cats else {"sizes": {}}
        if cfg["fill_categories"]:
            stages.append(ModeFillModel({"modes": most_frequent(df.sparkSession, labels), "tokens": []}))
        stages.append(EncodeModel(labels))

        parts = [f"{c}_{s}" for c in by_role["datetime"] for s in DATE_PART_SUFFIXES]
        final = keep + ([label] if label else []) + numbers + sum(nested.outputs().values(), []) + parts + [f"{c}_index" for c in cats]
        ledger = self._ledger(df, roles, keep, label, others, nested.outputs(), means, steps, labels["sizes"], cfg)
        stages.append(SelectModel({"columns": final, "ledger": ledger}))
        return PipelineModel(stages)

    @staticmethod
    def _first_pass(df: DataFrame, work: list[str], types: dict, cfg: dict) -> dict[str, str]:
        """One scan over the stacked columns; every measure is one expression for all columns."""
        if not work:
            return {}
        stats = (examined_cells(df, [(c, types[c]) for c in work], cfg["tokens"]).groupBy("column_name")
                 .agg(*[m.alias(k) for k, m in cell_measures().items()]).collect())
        r = {row["column_name"]: row for row in stats}
        roles = {}
        for c in work:
            dt, s = types[c], r.get(c)
            rows_n = s["row_count"] if s else 0
            miss = s["missing_count"] if s else 0
            present = rows_n - miss
            if rows_n > 0 and 100.0 * miss >= cfg["sparse_threshold"] * rows_n:
                roles[c] = "sparse"
            elif is_temporal(dt) or (is_string(dt) and present > 0 and s["date_count"] >= cfg["min_share"] * present):
                roles[c] = "datetime"
            elif s and s["nonnull"] > 0 and s["lo"] == s["hi"] and s["short"] == s["long"]:
                roles[c] = "constant"
            elif is_string(dt) and present > 0 and s["url_count"] >= cfg["min_share"] * present:
                roles[c] = "url"
            elif is_numeric(dt) or (is_string(dt) and present > 0 and s["clean_count"] > cfg["numeric_share"] * present):
                roles[c] = "numerical"
            else:
                roles[c] = "categorical"
        return roles

    @staticmethod
    def _numeric_pass(staged: DataFrame, numbers: list[str], cfg: dict) -> tuple[dict, dict]:
        if not numbers:
            return {}, {}
        summary = numeric_summary(staged, numbers)
        thr, limit = cfg["skew_threshold"], cfg["min_distinct"]
        skewed = [c for c in numbers if summary[c]["skewness"] is not None and abs(summary[c]["skewness"]) > thr]
        distinct = {c: summary[c]["least_distinct"] for c in skewed}
        distinct.update(exact_distinct(staged, [c for c in skewed if distinct[c] <= limit]))
        means = {c: summary[c] for c in numbers}
        steps = {}
        for c in skewed:
            if distinct[c] <= limit:
                continue
            sk, lo = summary[c]["skewness"], summary[c]["min"]
            shift = shift_for(lo)
            steps[c] = {"method": "log" if sk > thr else "boxcox", "shift": shift, "floor": lo + shift,
                        "lambda": None, "skewness": sk}
        lams = boxcox_lambdas(staged, {c: s["shift"] for c, s in steps.items() if s["method"] == "boxcox"})
        for c, lam in lams.items():
            steps[c]["lambda"] = lam
            if lam is None:
                steps[c]["method"] = "none"
        return means, steps

    @staticmethod
    def _ledger(df, roles, keep, label, others, nested, means, steps, labels, cfg) -> list[dict]:
        rows = []
        for c in df.columns:
            if c in keep:
                rows.append({"column_name": c, "role": "key", "action": "keep", "output_column": c, "fitted_value": None})
            elif c == label:
                rows.append({"column_name": c, "role": "label", "action": "to_double", "output_column": c, "fitted_value": None})
            elif c in others:
                rows.append({"column_name": c, "role": "other", "action": "nested_features" if c in nested else "drop",
                             "output_column": ",".join(nested[c]) if c in nested else None, "fitted_value": None})
            else:
                role = roles[c]
                if role in ("sparse", "constant"):
                    rows.append({"column_name": c, "role": role, "action": "drop", "output_column": None, "fitted_value": None})
                elif role == "datetime":
                    rows.append({"column_name": c, "role": role, "action": "split_datetime",
                                 "output_column": ",".join(f"{c}_{s}" for s in DATE_PART_SUFFIXES), "fitted_value": None})
                elif role == "numerical":
                    acts = ["to_double", "fill_mean"]
                    if c in steps and steps[c]["method"] != "none":
                        acts.append(steps[c]["method"])
                    rows.append({"column_name": c, "role": role, "action": ",".join(acts), "output_column": c,
                                 "fitted_value": means[c]["mean"]})
                else:
                    acts = (["clean_url"] if role == "url" else []) + (["fill_mode"] if cfg["fill_categories"] else []) + ["encode"]
                    rows.append({"column_name": c, "role": role, "action": ",".join(acts), "output_column": f"{c}_index",
                                 "fitted_value": float(labels.get(c, 0))})
        return rows
