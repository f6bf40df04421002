"""Phrases whose words occur together more often than chance, counted with stripes of next words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkscrub.llm.groups import settle
from sparkscrub.llm.shingles import mix

#: What each byte of a text is: 0 part of a word, 1 between words, 2 between pieces. Phrases stay within a piece.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
CHUNK_BYTES = 4_000_000
#: Stripes of prefixes of no word, one word and so on are spread over so many tasks by their next words.
STRIPE_PARTS = (64, 16, 4, 1)
MOST_CELLS = 500_000
#: A sieve never has more bits than this (16 MB). Beyond that it lets more rare phrases through, which are counted and then dropped.
SIEVE_BITS = 2**27
#: An odd factor, so that the hash of a phrase depends on the order of its words.
ORDERED = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a chunk of text: places of their bytes, their pieces, and a hash of each, distinct for each ``seed``."""

    def __init__(self, data: bytes, seed: int):
        raw = np.frombuffer(data, np.uint8)
        kind = KIND[raw]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        self.data, self.starts, self.ends = data, edges[::2], edges[1::2]
        self.pieces = np.searchsorted(np.flatnonzero(kind == 2), self.starts)
        lengths = self.ends - self.starts
        firsts = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
        letters = mix((place.astype(np.uint64) << np.uint64(8)) + raw[kind == 0] + np.uint64(1))
        self.hashes = mix(np.add.reduceat(letters, firsts) + np.uint64(seed)) if len(firsts) else np.empty(0, np.uint64)

    def __getitem__(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]]


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in a sieve; a few others pass too."""
    place = hashes & np.uint64(64 * len(sieve) - 1)
    return (sieve[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def windows(words: Words, sieves: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two words and so on: the hash of each window, and whether it may be frequent.

    A window is counted only if the two windows that are one word shorter passed their sieve.
    """
    hashes, hopeful = words.hashes, np.ones(len(words.hashes), bool)
    yield hashes, hopeful
    for size, sieve in enumerate(sieves, 2):
        hopeful = hopeful & passes(sieve, hashes)
        hopeful = hopeful[:-1] & hopeful[1:] & (words.pieces[:1 - size] == words.pieces[size - 1:])
        hashes = mix(hashes[:-1] * ORDERED + words.hashes[size - 1:])
        yield hashes, hopeful


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The texts of a batch in lower case by language, joined to chunks of a few MB; longer texts are cut between pieces."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def joined(lang: str) -> tuple[str, Words]:
        sizes.pop(lang)
        return lang, Words(b"\n".join(held.pop(lang)), crc32(lang.encode()))

    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
        text, start = (text or b"").lower(), 0
        while start < len(text):
            cut = PIECE_END.search(text, start + CHUNK_BYTES)
            end = cut.end() if cut else len(text)
            held.setdefault(lang, []).append(text[start:end])
            sizes[lang] = sizes.get(lang, 0) + end - start
            start = end
            if sum(sizes.values()) > CHUNK_BYTES:
                yield joined(max(sizes, key=sizes.get))
    for lang in list(held):
        yield joined(lang)


def next_sieve(texts: DataFrame, sieves: list, least: int) -> np.ndarray:
    """A bit for the hash of each window, one word longer than those of the last sieve, that occurs ``least`` times."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [s.value for s in sieves]
        for batch in batches:
            for _, words in chunks(batch):
                *_, (hashes, hopeful) = windows(words, known)
                values, counts = np.unique(hashes[hopeful], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["hash", "n"])

    frequent = texts.mapInArrow(hashed, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.col("hash").bitwiseAND(F.lit(SIEVE_BITS - 1))
    bits = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    sieve = np.zeros(SIEVE_BITS // 64, np.uint64)
    sieve[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    marked = int(np.bitwise_count(sieve).sum())
    while len(sieve) > 1024 and 64 * marked < 64 * len(sieve) // 2:  # one bit in 64 is enough to rule out most windows
        sieve = sieve[:len(sieve) // 2] | sieve[len(sieve) // 2:]
    return sieve


def add_counts(held: dict, lang: str, words: Words, known: list[np.ndarray]) -> int:
    """Add a chunk to the stripes ``{(lang, words in the prefix, prefix): {next word: n}}``; returns the number of counts added."""
    phrases, prefixes, added = {}, None, 0
    for size, (hashes, hopeful) in enumerate(windows(words, known), 1):
        if size <= len(known):
            hopeful = hopeful & passes(known[size - 1], hashes)
        places = np.flatnonzero(hopeful)
        distinct, first, counts = np.unique(hashes[places], return_index=True, return_counts=True)
        if size == 1:
            root = held.setdefault((lang, 0, ""), {})
            root[""] = root.get("", 0) + len(hashes) - len(places)
        longer = {}
        for hashed, i, n in zip(distinct.tolist(), places[first].tolist(), counts.tolist()):
            prefix, word = phrases[int(prefixes[i])] if size > 1 else "", words[i + size - 1].decode()
            longer[hashed] = f"{prefix} {word}" if size > 1 else word
            stripe = held.setdefault((lang, size - 1, prefix), {})
            stripe[word] = stripe.get(word, 0) + n
        phrases, prefixes, added = longer, hashes, added + len(distinct)
    return added


def stripes(texts: DataFrame, sieves: list) -> DataFrame:
    """``lang, prefix, part, next, n``: how often each word follows each prefix in the texts of a task, as arrays.

    The prefixes are the empty one and all phrases that may be frequent. The stripe of the empty one
    counts all words, those that can't be frequent together under ``''``.
    """
    def striped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [s.value for s in sieves]
        held, cells = {}, 0
        for batch in batches:
            for lang, words in chunks(batch):
                cells += add_counts(held, lang, words, known)
                if cells > MOST_CELLS and (cells := sum(map(len, held.values()))) > MOST_CELLS:
                    yield from rows(held)
                    held, cells = {}, 0
        yield from rows(held)

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        parts: dict[tuple, tuple[list[str], list[int]]] = {}
        for (lang, size, prefix), stripe in held.items():
            spread = STRIPE_PARTS[min(size, len(STRIPE_PARTS) - 1)]
            for word, n in stripe.items():
                after, ns = parts.setdefault((lang, prefix, crc32(word.encode()) % spread if spread > 1 else 0), ([], []))
                after.append(word)
                ns.append(n)
        keys = list(parts)
        for i in range(0, len(keys), 10_000):
            some = keys[i:i + 10_000]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(zip(*some), (pa.string(), pa.string(), pa.int32()))), pa.array([parts[k][0] for k in some], pa.list_(pa.string())),
                 pa.array([parts[k][1] for k in some], pa.list_(pa.int64()))], ["lang", "prefix", "part", "next", "n"])

    return texts.mapInArrow(striped, "lang string, prefix string, part int, next array<string>, n array<long>")


def merge_stripes(parts: DataFrame, least: int) -> DataFrame:
    """``lang, prefix, next, n``: the stripes of all tasks added up word by word, without words seen less than ``least`` times.

    All words after the empty prefix stay, since they add up to the number of words. A task holds one
    part of one stripe at a time.
    """
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sums = None, Counter()
        for batch in batches:
            done = []
            for *this, words, ns in zip(*(c.to_pylist() for c in batch.columns)):
                if this != key:
                    done.append((key, sums))
                    key, sums = this, Counter()
                for word, n in zip(words, ns):
                    sums[word] += n
            yield rows(done)
        yield rows([(key, sums)])

    def rows(done: list[tuple[list, Counter]]) -> pa.RecordBatch:
        cells = [(key[0], key[1], word, n) for key, sums in done if key for word, n in sums.items() if n >= least or not key[1]]
        columns = zip(*cells) if cells else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64()))], ["lang", "prefix", "next", "n"])

    keys = ["lang", "prefix", "part"]
    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merged, "lang string, prefix string, next string, n long")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100, covered: int = 100,
                 most: int = 2000) -> DataFrame:
    """The phrases of each language that are far more frequent than their parts suggest.

    Words are lower-cased (A-Z) and end at spaces and tabs; phrases of 2 to ``longest`` words stay between
    the marks ``.,;:!?`` and line ends, and occur ``least`` times or more. With ``n`` words in all, a phrase
    seen ``a`` times and cut into parts seen ``l`` and ``r`` times scores ``floor(1000 a n / (l r))``; its
    lowest-scoring cut counts, on ties that with the shortest first part. Phrases inside a longer one with
    at least ``covered`` percent of their count are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the first ``most`` of each language by score, count and
    text. Null texts have no words, a null language is ``und``, repeated rows count each time. All counts are
    exact: texts are read once for each length to rule out phrases that can't be frequent, then once to count.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    sieves = []
    for _ in range(1, longest):
        sieves.append(spark.sparkContext.broadcast(next_sieve(texts, sieves, least)))
    cells = settle(merge_stripes(stripes(texts, sieves), least), "stripes")
    words = cells.where("prefix = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    counted = cells.where((F.col("n") >= least) & (F.col("next") != "")).select("lang", "prefix", phrase.alias("phrase"), F.col("n").alias("a"))

    # A phrase's most frequent extension by a word after it is the largest count in its stripe; by one before it, in those of others.
    suffix = F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)")
    longer = counted.select("lang", F.explode(F.array("prefix", suffix)).alias("phrase"), F.col("a").alias("longer")).where("phrase <> ''")
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    chosen = (counted.where("prefix <> ''").join(longer, ["lang", "phrase"], "left")
              .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))))

    parts = F.split("phrase", " ")
    cuts = chosen.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(parts, F.col("k") + 1, F.size(parts)), " ").alias("rest"))
    cuts = (cuts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(counted.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
            .join(F.broadcast(words), "lang"))
    a, l, r, n = (F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "n"))
    cuts = cuts.withColumn("above", 1000 * a * n).withColumn("below", l * r).withColumn("score", F.expr("above div below"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
