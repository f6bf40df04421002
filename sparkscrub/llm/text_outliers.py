"""Texts whose statistics are far from those of their language and source.

Counts of words, symbols and repetitions are taken from each whole text, transformed to even
scales, and compared with a robust centre and covariance of the texts of the same language and
source: the minimum-covariance-determinant estimate. All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkscrub.llm.groups import settle

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: Variance that each statistic has at least, beside what the ones before it explain. For words and lengths it only guards
#: against division by zero. Most texts have no symbols or repetitions at all, so that their central texts show no spread to
#: estimate; there it is the spread at which a single symbol or repeated line doesn't make an outlier.
LEAST_VARIANCE = {"z_words": 0.01, "z_length": 0.01, "z_symbols": 0.22, "z_lines": 0.6, "z_repeats": 0.6}
#: Words after which a longer text no longer tells its mean word length better, since subjects differ.
SUBJECT_WORDS = 2000
CENTRAL_SHARE = 0.75
BINS_PER_E = 10


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each whole text; null counts as empty.

    Three-word windows are compared by 64-bit hashes, sorted together with their places, so windows
    that occur again stand next to each other.
    """
    text = F.coalesce(text_col, F.lit(""))
    words = F.array_remove(F.split(text, WHITE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)
    out = docs.withColumn("_words", words).withColumn("n_words", F.size("_words").cast("long"))
    out = out.withColumn("_windows", F.when(F.col("n_words") >= 3, F.zip_with(
        F.zip_with(F.slice("_words", 1, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")),
                   F.slice("_words", 2, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")),
                   lambda a, b: F.xxhash64(a, b)),
        F.slice("_words", 3, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")),
        lambda ab, c: F.xxhash64(ab, c))))
    sorted_ = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), sorted_))
    again = F.filter(F.transform("_sorted", lambda x, i: F.when(
        (x["h"] == F.get("_sorted", i - 1)["h"]) | (x["h"] == F.get("_sorted", i + 1)["h"]), x["i"])), lambda x: x.isNotNull())
    covered = F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x, x + 1, x + 2)))))
    return (out.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"))
            .withColumn("_lines", lines)
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.when(F.col("_sorted").isNull(), F.lit(0)).otherwise(covered).cast("long"))
            .drop("_words", "_windows", "_sorted", "_lines"))


def chi_square_share(x: float, freedom: int) -> float:
    """Share of a chi-square distribution at or below ``x``, by the series of the incomplete gamma function."""
    a, half = freedom / 2, x / 2
    term = total = 1 / a
    for k in range(1, 500):
        term *= half / (a + k)
        total += term
    return total * math.exp(-half + a * math.log(half) - math.lgamma(a)) if x > 0 else 0.0


def chi_square_point(share: float, freedom: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, freedom) < share else (low, middle)
    return high


def log_length() -> Column:
    """Logarithm of the mean length of a text's words."""
    return F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1)))


def scales(usual_length: Column) -> dict[str, Column]:
    """The statistics, transformed so that typical texts spread evenly around a centre.

    A short text's mean word length varies more by chance, so its difference from ``usual_length``
    (the logarithm that is usual among comparable texts) is divided by that chance.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "z_words": F.log1p("n_words"),
        "z_length": (log_length() - usual_length) / F.sqrt(1 / words + 1 / SUBJECT_WORDS),
        "z_symbols": F.log1p(100 * F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "z_lines": F.log1p("n_dup_lines"),
        "z_repeats": F.log1p(100 * F.col("n_repeat_words") / words),
    }


def estimates(sums: DataFrame, keys: list[str], p: range, consistent: float) -> DataFrame:
    """Centres ``m_i``, and the inverse ``w_i_j`` of the scatter's Cholesky factor, from sums of values and products.

    Also returns ``spread``, the logarithm of the scatter's determinant.
    """
    now = sums.select(*keys, "n", *[(F.col(f"s_{i}") / F.col("n")).alias(f"m_{i}") for i in p],
                      *[F.col(f"q_{i}_{j}") for i in p for j in range(i + 1)])
    names = list(LEAST_VARIANCE)
    for i in p:  # the factor l, row by row, then its inverse w
        for j in range(i + 1):
            scatter = consistent * (F.col(f"q_{i}_{j}") - F.col("n") * F.col(f"m_{i}") * F.col(f"m_{j}"))
            value = scatter / F.col("n")
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            now = now.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(LEAST_VARIANCE[names[i]]))) if i == j else value / F.col(f"l_{j}_{j}"))
    for i in p:
        for j in range(i + 1):
            value = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            now = now.withColumn(f"w_{i}_{j}", value / F.col(f"l_{i}_{i}"))
    return now.select(*keys, *[f"m_{i}" for i in p], *[f"w_{i}_{j}" for i in p for j in range(i + 1)],
                      sum((2 * F.log(f"l_{i}_{i}") for i in p), F.lit(0.0)).alias("spread"))


def robust_centres(stats: DataFrame, groups: list[str], steps: int = 5, starts: int = 3) -> DataFrame:
    """Minimum-covariance-determinant centre and inverse scatter of each group.

    Each step keeps the share ``CENTRAL_SHARE`` of a group's rows that lie nearest to its last
    estimate and estimates anew from those, which never raises the determinant. This is done from
    several starts, the medians and middle ranges of disjoint parts of the group, and the estimate
    with the smallest determinant is returned. Rows are summed by bins of their distance, so a
    group of any size reaches a task as a few hundred sums.

    Returns the group columns, ``m_i`` and the lower triangle ``w_i_j`` that turns centred
    statistics into independent ones of variance one.
    """
    names = list(LEAST_VARIANCE)
    p, keys = range(len(names)), [*groups, "_start"]
    consistent = CENTRAL_SHARE / chi_square_share(chi_square_point(CENTRAL_SHARE, len(names)), len(names) + 2)
    parts = stats.groupBy(*groups, F.pmod(F.xxhash64(*names), F.lit(starts)).cast("int").alias("_start"))
    now = parts.agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"r_{i}") for i, n in enumerate(names)])
    now = now.select(*keys, *[F.col(f"r_{i}")[1].alias(f"m_{i}") for i in p], *[
        (1 / F.greatest((F.col(f"r_{i}")[2] - F.col(f"r_{i}")[0]) / 1.349, F.lit(math.sqrt(LEAST_VARIANCE[names[i]]))) if i == j else F.lit(0.0))
        .alias(f"w_{i}_{j}") for i in p for j in range(i + 1)])
    tried = stats.withColumn("_start", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))
    for _ in range(steps):
        far = with_distance(tried, settle(now, "robust-centres"), keys, names).where("distance is not null")
        binned = far.groupBy(*keys, F.floor(F.log(F.col("distance") + 1e-6) * BINS_PER_E).alias("_bin")).agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(f"s_{i}") for i, n in enumerate(names)],
            *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"q_{i}_{j}") for i in p for j in range(i + 1)])
        nearer = Window.partitionBy(*keys).orderBy("_bin")
        central = (binned.withColumn("_before", F.coalesce(F.sum("n").over(nearer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                   .withColumn("_all", F.sum("n").over(Window.partitionBy(*keys)))
                   .where(F.col("_before") < CENTRAL_SHARE * F.col("_all")))
        sums = central.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in binned.columns if c[:2] in ("s_", "q_")])
        now = estimates(sums, keys, p, consistent)
    now = settle(now, "robust-centres")
    values = [c for c in now.columns if c[:2] in ("m_", "w_")]
    best = now.groupBy(*groups).agg(F.min_by(F.struct(*values), F.struct("spread", "_start")).alias("best"))
    return settle(best.select(*groups, "best.*"), "robust-centres")


def pooled(stats: DataFrame, groups: list[str], least_texts: int) -> DataFrame:
    """Put groups with fewer than ``least_texts`` texts that pass the rules together, by the last group column first.

    Small sources of a language become one group, and what is still small becomes one group of all languages.
    """
    for g in reversed(groups):
        large = (stats.where(~F.col("base_failed")).groupBy(*groups).count().where(F.col("count") >= least_texts)
                 .select(*[F.col(k).alias(f"{k}_") for k in groups], F.lit(True).alias("_large")))
        same = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in groups]
        stats = (stats.join(large, same, "left").withColumn(g, F.when(F.col("_large"), F.col(g)).otherwise(F.lit("\0small")))
                 .drop("_large", *[f"{k}_" for k in groups]))
    return stats


def with_distance(stats: DataFrame, centres: DataFrame, groups: list[str], names: list[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each row to its group's centre."""
    total = F.lit(0.0)
    for i in range(len(names)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"w_{i}_{j}") * (F.col(names[j]) - F.col(f"m_{j}"))
        total = total + part * part
    same = [F.col(f"s.{g}").eqNullSafe(F.col(f"c.{g}")) for g in groups]
    return stats.alias("s").join(centres.alias("c"), same, "left").select("s.*", total.alias("distance"))


def reject_outliers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source"),
                    least_words: int = 50, most_repeated: int = 50, clean_loss: float = 1e-4, least_texts: int = 50) -> DataFrame:
    """Judge each text by fixed rules and by its distance from its language and source.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated three-word windows), ``kept`` and ``distance``.
    A text is kept if it passes the rules and its squared distance is one that a share of at least
    ``clean_loss`` of normal texts would exceed. Only texts that pass the rules shape the estimates.
    Sources with fewer than ``least_texts`` such texts are judged together within their language, and
    languages that are still smaller together; with fewer texts than that in all, only the rules decide
    and ``distance`` is null.

    A null text counts as empty and fails. Null languages and sources are groups of their own. Every
    row gives one row. Other columns are ignored.
    """
    named = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                        *[F.col(g).cast("string").alias(f"_g{i}") for i, g in enumerate(groups)])
    counted = text_statistics(named, "_text").drop("_text")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    stats = settle(counted.withColumn("base_failed", failed), "text-statistics")
    keys, names = [f"_g{i}" for i in range(len(groups))], list(LEAST_VARIANCE)
    stats = settle(pooled(stats, keys, least_texts), "text-statistics")
    usual = (stats.where(~F.col("base_failed")).groupBy(*keys)
             .agg(F.percentile_approx(log_length(), 0.5, 10_000).alias("_usual"), F.count(F.lit(1)).alias("_texts"))
             .where(F.col("_texts") >= least_texts).drop("_texts"))
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys]
    stats = settle(stats.alias("s").join(usual.alias("u"), same, "left").select("s.*", "_usual")
                   .withColumns(scales(F.col("_usual"))).drop("_usual"), "text-statistics")
    centres = robust_centres(stats.where(~F.col("base_failed") & F.col("z_length").isNotNull()), keys)
    cut = chi_square_point(1 - clean_loss, len(names))
    return with_distance(stats, centres, keys, names).select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= cut, F.lit(True))).alias("kept"), "distance")
