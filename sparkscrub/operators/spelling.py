"""Spelling correction against a dictionary table, as Spark joins.

Text is normalised (lower case, ASCII letters and digits, runs of three or more equal
letters cut to two) and split on single spaces. A token of three or more letters that
is not a dictionary word becomes the dictionary word at the smallest Levenshtein
distance, if that is at most two; ties go to the more frequent word, then the smaller.

How it runs:

1. The texts are tokenised and the distinct unknown tokens found with an anti-join.
2. Candidates come from the symmetric-delete rule: two strings within edit distance
   ``k`` share a variant made by deleting at most ``k`` characters from each. Both
   sides are exploded into such variants and equi-joined, and every candidate pair
   is verified with ``levenshtein``. Tokens longer than the longest word plus ``k``
   cannot be within ``k`` of any word and are skipped, which loses nothing.
3. The corrections of each distinct text are collected under a hash of it. Every row looks
   them up and rebuilds its own text, so texts are never multiplied by their tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import normalize_text, qcol, squeeze_repeats
from sparkscrub.functions.columns import is_flat

MAX_DISTANCE = 2
_CANDIDATE = r"^[a-z]{3,}$"


def prepare_text(c: Column) -> Column:
    """Normalise and squeeze repeats: the text the correction works on."""
    return squeeze_repeats(normalize_text(c))


def deletion_variants(word: Column, deletes: int = MAX_DISTANCE) -> Column:
    """The word and every string made by deleting up to ``deletes`` of its characters."""
    def drop_one(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(w)),
            lambda i: F.concat(F.substr(w, F.lit(1), i - 1), F.substr(w, i + 1)),
        )

    level = F.array(word)
    every = F.array(word)
    for _ in range(deletes):
        level = F.array_distinct(F.flatten(F.transform(level, lambda w: F.when(F.length(w) > 0, drop_one(w)).otherwise(F.array().cast("array<string>")))))
        every = F.concat(every, level)
    return F.array_distinct(every)


def learn_dictionary(df: DataFrame, column: str, min_share: float = 0.02) -> DataFrame:
    """(word, freq): distinct non-empty normalised tokens making up at least ``min_share``
    of all non-empty tokens of the column."""
    counts = (df.select(F.explode(F.split(prepare_text(qcol(column)), " ", -1)).alias("word"))
              .where(F.col("word") != "")
              .groupBy("word").agg(F.count(F.lit(1)).alias("freq")))
    total = counts.agg(F.sum("freq")).collect()[0][0] or 0
    return counts.where(F.col("freq") >= F.lit(float(min_share)) * F.lit(total))


def longest_word(dictionary: DataFrame) -> int | None:
    return dictionary.agg(F.max(F.length("word"))).collect()[0][0]


def corrections(tokens: DataFrame, dictionary: DataFrame, max_distance: int = MAX_DISTANCE,
                longest: int | None = None) -> DataFrame:
    """(token, word) for every distinct unknown token that has a dictionary word within
    ``max_distance`` edits. ``tokens`` has a ``token`` column; ``dictionary`` has
    ``word`` and ``freq``; ``longest`` (the longest word's length) is measured if not given."""
    words = dictionary.select(F.col("word").cast("string").alias("word"), F.col("freq").cast("bigint").alias("freq"))
    if longest is None:
        longest = longest_word(words)
    if longest is None:
        return tokens.sparkSession.createDataFrame([], "token string, word string")
    unknown = (tokens.select("token").where(F.col("token").rlike(_CANDIDATE))
               .where(F.length("token") <= longest + max_distance)
               .distinct()
               .join(words, F.col("token") == F.col("word"), "left_anti"))
    token_variants = unknown.select("token", F.explode(deletion_variants(F.col("token"), max_distance)).alias("variant"))
    word_variants = words.select("word", "freq", F.explode(deletion_variants(F.col("word"), max_distance)).alias("variant"))
    pairs = (token_variants.join(word_variants, "variant")
             .where(F.abs(F.length("token") - F.length("word")) <= max_distance)
             .select("token", "word", "freq").distinct())
    scored = pairs.select("token", "word", "freq", F.levenshtein("token", "word", max_distance).alias("d")).where(F.col("d") >= 0)
    best = scored.groupBy("token").agg(F.min(F.struct("d", (-F.col("freq")).alias("nf"), "word")).alias("b"))
    return best.select("token", F.col("b.word").alias("word"))


def text_key(text: Column) -> Column:
    """A short stand-in for a text when it is shuffled; null for no text.

    Texts may share a key: a token has the same correction in every text, so they can share their corrections too.
    """
    return F.when(text.isNotNull(), F.xxhash64(text))


def corrections_by_text(texts: DataFrame, dictionary: DataFrame, max_distance: int = MAX_DISTANCE,
                        longest: int | None = None) -> DataFrame:
    """(key, fixes): for each key of a text with a misspelt token, a map from such tokens to words.

    Tokens are shuffled with the key of their text, never with the text itself. Dictionary words need no
    correction, so they are dropped first; a dictionary that is small enough to broadcast does that without a shuffle.
    """
    split = F.filter(F.split(prepare_text(F.col("text")), " ", -1), lambda t: t.rlike(_CANDIDATE))
    tokens = texts.select(text_key(F.col("text")).alias("key"), F.explode(F.array_distinct(split)).alias("token"))
    fix = corrections(tokens, dictionary, max_distance, longest)
    unknown = tokens.join(dictionary.select(F.col("word").cast("string")), F.col("token") == F.col("word"), "left_anti")
    return (unknown.join(fix, "token").groupBy("key")
            .agg(F.map_from_entries(F.collect_set(F.struct("token", "word"))).alias("fixes")))


def correct_spelling(df: DataFrame, columns: Sequence[str], dictionary: DataFrame,
                     max_distance: int = MAX_DISTANCE, longest: int | None = None) -> DataFrame:
    """Correct each column in place against ``dictionary`` (word, freq). NULL stays NULL.

    Each row looks up the corrections of its text and rebuilds the text itself. Rows without a
    text get keys that differ from row to row, so they spread over all tasks; they stay null whatever they find.
    """
    cols = list(columns)
    if not cols:
        return df
    stacked = df.select(F.explode(F.array(*[qcol(c).cast("string") for c in cols])).alias("text"))
    found = corrections_by_text(stacked, dictionary, max_distance, longest)
    spread = F.xxhash64(*[qcol(f.name) for f in df.schema.fields if is_flat(f.dataType)])
    out = df
    for i, c in enumerate(cols):
        fixes = found.select(F.col("key").alias(f"__k{i}"), F.col("fixes").alias(f"__f{i}"))
        out = (out.withColumn(f"__t{i}", F.coalesce(text_key(qcol(c).cast("string")), spread))
               .join(fixes, F.col(f"__t{i}") == F.col(f"__k{i}"), "left"))

    def rebuilt(c: str, fixes: Column) -> Column:
        text = prepare_text(qcol(c).cast("string"))
        return F.when(fixes.isNull(), text).otherwise(F.array_join(
            F.transform(F.split(text, " ", -1), lambda t: F.coalesce(F.try_element_at(fixes, t), t)), " "))

    final = {c: rebuilt(c, F.col(f"__f{i}")) for i, c in enumerate(cols)}
    return out.select(*[final[c].alias(c) if c in final else qcol(c) for c in df.columns])
