"""Imputation by models: every gap gets a prediction from the row's other columns.

Labels come from the category columns that tell them best, numbers from one linear regression for each
group of rows. Both are fitted from grouped counts and sums, so all columns share the same few scans,
however many labels they have. Only missing cells change.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import DEFAULT_MISSING_TOKENS, is_missing, qcol
from sparkscrub.operators.impute import column_modes
from sparkscrub.operators.skew import observed, one_row
from sparkscrub.session import fresh_folder

#: Groups of rows are hashed to so many buckets, each with a regression of its own; so the fitted state has a fixed size.
GROUP_BUCKETS = 1024


def _key(df: DataFrame, columns: Sequence[str], tokens: Sequence[str]) -> Column:
    """A hash of the row's values in ``columns``; missing ones count as a value."""
    return F.xxhash64(*[F.coalesce(F.when(~is_missing(qcol(c), df.schema[c].dataType, tokens), qcol(c).cast("string")), F.lit("")) for c in columns])


def _telling_columns(df: DataFrame, targets: Sequence[str], predictors: Sequence[str], tokens: Sequence[str]) -> list[tuple[str, tuple[str, ...]]]:
    """For each target, the one or two columns that tell its label most often, and then the best single other column.

    A group of rows with equal values tells a label as often as its most frequent one occurs, less once: a
    label is never told by its own row, so columns of unique values tell nothing.
    """
    tried = [(t, s) for t in targets for size in (1, 2) for s in combinations([c for c in predictors if c != t], size)]
    if not tried:
        return []
    rows = F.array(*[F.struct(F.lit(i).alias("place"), _key(df, s, tokens).alias("key"),
                              F.when(~is_missing(qcol(t), df.schema[t].dataType, tokens), qcol(t).cast("string")).alias("label"))
                     for i, (t, s) in enumerate(tried)])
    counts = df.select(F.inline(rows)).where("label is not null").groupBy("place", "key", "label").count()
    told = counts.groupBy("place", "key").agg((F.max("count") - 1).alias("told")).groupBy("place").agg(F.sum("told").alias("told"))
    score = {r["place"]: r["told"] for r in told.collect()}
    chosen = []
    for t in targets:
        ranked = sorted((-score.get(i, 0), len(s), i) for i, (target, s) in enumerate(tried) if target == t)
        best = [tried[i] for _, _, i in ranked[:1]]
        chosen += best + [tried[i] for _, size, i in ranked[1:] if size == 1][:1]
    return chosen


def impute_labels(df: DataFrame, targets: Sequence[str], predictors: Sequence[str], tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
                  choose_rows: int = 1_000_000) -> DataFrame:
    """Fill missing cells of label columns with the label most frequent among rows alike.

    Which columns make rows alike is chosen for each target (see ``_telling_columns``) on a sample of about
    ``choose_rows`` rows; the labels are counted over all rows. Values never seen with a label leave it to
    the next best column, then to the most frequent label. A column without any label stays as it is.
    """
    modes = column_modes(df, targets, tokens)
    targets = [t for t in targets if modes[t] is not None]
    rows = df.count()
    sample = df.sample(choose_rows / rows, seed=1) if rows > choose_rows else df
    chosen = _telling_columns(sample, targets, list(dict.fromkeys([*predictors, *targets])), tokens)
    told = {t: [] for t in targets}
    out = df
    if chosen:
        labelled = F.array(*[F.struct(F.lit(i).alias("place"), _key(df, s, tokens).alias("key"),
                                      F.when(~is_missing(qcol(t), df.schema[t].dataType, tokens), qcol(t).cast("string")).alias("label"))
                             for i, (t, s) in enumerate(chosen)])
        counts = df.select(F.inline(labelled)).where("label is not null").groupBy("place", "key", "label").count()
        best = counts.groupBy("place", "key").agg(F.min(F.struct((-F.col("count")).alias("neg"), "label")).alias("best"))
        location = fresh_folder(df.sparkSession, "telling-labels")
        best.select("place", "key", "best.label").write.partitionBy("place").parquet(location)
        table = df.sparkSession.read.schema("key long, label string, place int").parquet(location)
        for i, (t, s) in enumerate(chosen):
            part = table.where(F.col("place") == i).select(F.col("key").alias(f"__k{i}"), F.col("label").alias(f"__l{i}"))
            out = out.join(part, _key(df, s, tokens) == F.col(f"__k{i}"), "left")
            told[t].append(F.col(f"__l{i}"))
    filled = {t: F.when(is_missing(qcol(t), df.schema[t].dataType, tokens), F.coalesce(*told[t], F.lit(modes[t])).cast(df.schema[t].dataType))
              .otherwise(qcol(t)).alias(t) for t in targets}
    return out.select(*[filled.get(c, qcol(c)) for c in df.columns])


def _regressions(df: DataFrame, targets: Sequence[str], numbers: Sequence[str], bucket: Column, means: dict[str, float]) -> dict:
    """``{bucket: {target: coefficients}}`` of the regressions of each target on the other numbers; bucket None has all rows.

    One grouped aggregate sums the products of all pairs of numbers, once for each set of targets that rows
    have; a target's equations add up the sums of the rows that have it. A small group leans on the
    regression over all rows.
    """
    centred = [F.coalesce(observed(df, c) - means[c], F.lit(0.0)).alias(f"z{i}") for i, c in enumerate(numbers)]
    has = F.filter(F.array(*[F.when(observed(df, t).isNotNull(), F.lit(i)) for i, t in enumerate(targets)]), lambda t: t.isNotNull())
    values = ["1D", *(f"z{i}" for i in range(len(numbers)))]
    pairs = list(combinations(range(len(values)), 2)) + [(i, i) for i in range(len(values))]
    sums = (df.select(bucket.alias("bucket"), has.alias("has"), *centred).groupBy("bucket", "has")
            .agg(*[F.sum(F.expr(f"{values[i]} * {values[j]}")).alias(f"p{k}") for k, (i, j) in enumerate(pairs)])
            .select("bucket", F.explode("has").alias("target"), *[f"p{k}" for k in range(len(pairs))])
            .groupBy("bucket", "target").agg(*[F.sum(f"p{k}").alias(f"p{k}") for k in range(len(pairs))]))
    squares = {}
    for row in sums.collect():
        matrix = np.empty((len(values), len(values)))
        for k, (i, j) in enumerate(pairs):
            matrix[i, j] = matrix[j, i] = row[f"p{k}"]
        squares[row["bucket"], row["target"]] = matrix
    fitted: dict = {}
    for place, target in enumerate(targets):
        groups = {b: m for (b, t), m in squares.items() if t == place}
        if not groups:
            continue
        own = numbers.index(target) + 1
        others = [i for i in range(len(values)) if i != own]
        whole = sum(groups.values())
        for b, matrix in [*groups.items(), (None, whole)]:
            matrix = matrix + whole / whole[0, 0] * len(others) ** 2 / matrix[0, 0]
            left = matrix[np.ix_(others, others)]
            scale = np.sqrt(np.where(np.diag(left) > 0, np.diag(left), 1.0))
            solved = np.linalg.lstsq(left / np.outer(scale, scale) + 1e-9 * np.eye(len(others)), matrix[others, own] / scale, rcond=None)[0] / scale
            fitted.setdefault(b, {})[target] = np.insert(solved, own, 0.0).tolist()
    return fitted


def impute_numbers(df: DataFrame, targets: Sequence[str], predictors: Sequence[str] = (), group_by: Sequence[str] = (),
                   tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Fill missing numbers with linear regressions on the row's other numbers, one for each group of rows.

    Targets become doubles. They also serve as predictors of each other; missing predictors count as their
    mean. Predictions stay within the observed range. A column without any number stays NULL.
    """
    numbers = list(dict.fromkeys([*targets, *predictors]))
    stats = one_row(df, {f"{f}{i}": getattr(F, f)(observed(df, c)) for i, c in enumerate(numbers) for f in ("avg", "min", "max")})
    numbers = [c for i, c in enumerate(numbers) if stats[f"avg{i}"] is not None]
    place = {c: i for i, c in enumerate(dict.fromkeys([*targets, *predictors]))}
    means = {c: stats[f"avg{place[c]}"] for c in numbers}
    known = [t for t in targets if t in means]
    bucket = F.pmod(_key(df, group_by, tokens), F.lit(GROUP_BUCKETS)).cast("int") if group_by else F.lit(0)
    fitted = _regressions(df, known, numbers, bucket, means) if known else {}
    out = df
    if known:
        whole = fitted.pop(None)
        table = df.sparkSession.createDataFrame([(b, [f.get(t, whole[t]) for t in known]) for b, f in fitted.items()], "__b int, __c array<array<double>>")
        out = df.join(F.broadcast(table), bucket == F.col("__b"), "left")  # at most GROUP_BUCKETS rows
        overall = F.array(*[F.array(*map(F.lit, whole[t])) for t in known])
        coefficients = F.coalesce("__c", overall)
    centred = [F.lit(1.0), *(F.coalesce(observed(df, c) - means[c], F.lit(0.0)) for c in numbers)]
    filled = {}
    for t in dict.fromkeys(targets):
        if t not in means:
            filled[t] = F.lit(None).cast("double").alias(t)
            continue
        weights = coefficients[known.index(t)]
        value = sum((weights[i] * z for i, z in enumerate(centred) if i != numbers.index(t) + 1), F.lit(means[t]))
        within = F.greatest(F.least(value, F.lit(float(stats[f"max{place[t]}"]))), F.lit(float(stats[f"min{place[t]}"])))
        filled[t] = F.coalesce(observed(df, t), within).alias(t)
    return out.select(*[filled.get(c, qcol(c)) for c in df.columns])


def model_impute(df: DataFrame, labels: Sequence[str] = (), numbers: Sequence[str] = (), predictors: Sequence[str] = (),
                 group_by: Sequence[str] = ()) -> DataFrame:
    """Fill the gaps of all named columns, each with predictions of its own model.

    ``predictors`` are further category columns that may tell a label; ``group_by`` names those whose
    groups of rows get number models of their own.
    """
    out = impute_numbers(df, numbers, group_by=group_by) if numbers else df
    return impute_labels(out, labels, predictors) if labels else out
