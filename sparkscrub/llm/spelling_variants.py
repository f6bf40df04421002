"""Spelling variants of words, found by signatures of their letters, and the form that each stands for."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.groups import settle

#: Letters of words, the frequent ones first, so that dealing them out in turn gives parts of similar weight.
LETTERS = "enatiorhsulcdfgbmzwyqxvpkj" + "".join(map(chr, range(0xC0, 0x100)))
WORD = "[a-zÀ-ÿ]"
PARTS = 3
MOST_HELD = 300_000


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)``: the words of all whole texts and how often they occur, A-Z lower-cased.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF. A null text has none.
    """
    word = re.compile(f"{WORD}{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                held.update(word.findall((text.as_py() or b"").lower().decode()))
                if len(held) > MOST_HELD:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    def rows(held: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def signatures(word: Column, parts: int = PARTS) -> Column:
    """Texts of which two words with almost the same letters share at least one.

    A word's letters with their repeats are a binary vector: does it hold an ``e``, a second ``e``, and so
    on. An inserted or deleted letter changes one place of it, a replaced one two. So of ``parts`` parts of
    the alphabet, all but two at least hold exactly the same letters in both words; a signature lists the
    letters of such a choice of parts in order.
    """
    def held(chosen: tuple[int, ...]) -> Column:
        other = "".join(LETTERS[p::parts] for p in range(parts) if p not in chosen)
        return F.concat(F.lit("".join(map(str, chosen))), F.array_join(F.array_sort(F.split(F.translate(word, other, ""), "")), ""))

    return F.array(*[held(chosen) for chosen in combinations(range(parts), parts - 2)])


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """``(word, near)`` in both directions: pairs of ``words (word, ...)`` that differ by one edit.

    An edit inserts, deletes or replaces one code point. Words meet if they share a signature and the half
    that the edit leaves alone, so that mere anagrams don't; each meeting is then checked exactly. Words of
    a length meet each other, and those with one letter more. ``words`` must be distinct and at least two
    letters long.
    """
    def keyed(shorter: Column) -> DataFrame:
        half = F.floor(shorter / 2).cast("int")
        ends = F.array(F.concat(F.lit("<"), F.substring("word", F.lit(1), half)),
                       F.concat(F.lit(">"), F.expr("right(word, _shorter - floor(_shorter / 2))")))
        rows = words.select("word", shorter.alias("_shorter"), F.explode(signatures(F.col("word"), parts)).alias("_letters"))
        return rows.select("word", F.explode(ends).alias("_end"), "_letters", "_shorter").select(
            "word", F.xxhash64("_letters", "_end", "_shorter").alias("key"))

    size = F.length("word")
    own, longer = keyed(size).withColumn("more", F.lit(0)), keyed(size - 1).withColumn("more", F.lit(1))
    a, b = own.alias("a"), own.unionByName(longer).alias("b")
    meet = (F.col("a.key") == F.col("b.key")) & ((F.col("b.more") == 1) | (F.col("a.word") < F.col("b.word")))
    pairs = (a.join(b.hint("merge"), meet & (F.levenshtein("a.word", "b.word", 1) == 1))
             .select(F.col("a.word").alias("word"), F.col("b.word").alias("near")).distinct())
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*")


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words (word, n)``.

    A word's form is its most frequent near word (ties: the smallest in code-point order) if that is at
    least ``times`` as frequent, else null. Its root is where following forms ends, the word itself if it
    has no form. An empty table gives no rows.

    All joins are sort-merge joins. A table of words is several times larger in memory than its file, so by
    the file's size Spark would broadcast millions of words, which the driver may have no room for.
    """
    words = settle(words.select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), "n").hint("merge"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    common = F.when(-F.col("best.n") >= times * F.col("n"), F.col("best"))
    formed = settle(words.join(best.hint("merge"), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                            common["near"].alias("form"), (-common["n"]).alias("form_n")), "forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is `times` as frequent as the word before, so chains are short; every join doubles the steps followed.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(1, int(math.log(most, times)) + 1)
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = settle(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return formed.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
