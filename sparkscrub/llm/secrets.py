"""Secrets in texts: known shapes, and values in a credential's place that are hard to guess."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.guess_cost import LONGEST_WORD, guess_cost, suffix_costs

#: Shapes of secrets: pattern, the group whose length counts, and its least length. In order of rank.
SHAPES = {
    "assign": (re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),  # shorter runs hide nothing, so they need no match of their own
}
KEYWORDS = re.compile(r"(?i:password|passwd|secret|token|api_?key)", re.ASCII)
CONTEXT = re.compile(r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private)[_ -]?key|credentials?|login)[\"']?\x20*[:=]\x20*"
                     r"[\"']?(?=[^\s\"'<>,;]{6})", re.ASCII)
VALUE_END = re.compile(r"[\s\"'<>,;]|\Z", re.ASCII)
WORDS = 10_000
BATCH_TEXTS = 500


def common_words(docs: DataFrame, text_col: str = "text", most: int = WORDS) -> dict[str, int]:
    """The most frequent ASCII words of all texts and their ranks from 1 on, ties by spelling."""
    words = docs.select(F.explode(F.split(F.lower(text_col), "[^a-z]+")).alias("word")).where(F.length("word").between(3, LONGEST_WORD))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return {row["word"]: rank for rank, row in enumerate(top.collect(), 1)}


def secret_spans(text: str, ranks: dict[str, int], least_cost: float) -> list[tuple[str, int, int, float | None]]:
    """``(kind, start, end, log10 of guesses)`` of each secret, by start and then kind; ends are exclusive.

    ``guess`` spans are values in a credential's place, outside all ``assign`` spans, whose guess cost
    is at least ``least_cost``. Only values in such a place have a cost.
    """
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(SHAPES.items()):
        if kind == "assign" and not KEYWORDS.search(text) or kind == "access" and "AKIA" not in text:
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, m.end(), kind, guess_cost(m[group], ranks) if kind == "assign" else None))
    if ":" in text or "=" in text:
        taken = [(start, end) for start, _, end, kind, _ in found if kind == "assign"]
        place, first, end, costs = 0, 0, 0, []
        for m in CONTEXT.finditer(text):
            start = m.end()
            if start >= end:  # values that overlap have the same end, so one pass scores them all
                first, end = start, VALUE_END.search(text, start).start()
                costs = suffix_costs(text[first:end], ranks)
            while place < len(taken) and taken[place][1] <= start:
                place += 1
            if costs[start - first] >= least_cost and (place == len(taken) or taken[place][0] >= end):
                found.append((start, len(SHAPES), end, "guess", costs[start - first]))
    return [(kind, start, end, cost) for start, _, end, kind, cost in sorted(found, key=lambda f: f[:3])]


def find_secrets(docs: DataFrame, ranks: dict[str, int], id_col: str = "doc_id", text_col: str = "text",
                 least_cost: float = 8.0) -> DataFrame:
    """The secrets of each whole text: ``id_col`` and ``spans``, an array of ``kind, start, end, log10_guesses``.

    Places are code points from 0. A null text counts as empty. Every row gives one row; other
    columns are ignored. ``ranks`` are words that an attacker would try, as from ``common_words``.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("log10_guesses", pa.float64())]))
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                spans = [[dict(zip(("kind", "start", "end", "log10_guesses"), s)) for s in secret_spans(text.as_py() or "", ranks, least_cost)]
                         for text in batch.column("text")]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, shape)], ["id", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scanned, f"id {kind}, spans array<struct<kind:string,start:long,end:long,log10_guesses:double>>").withColumnRenamed(
        "id", id_col)


def mask_secrets(docs: DataFrame, ranks: dict[str, int], text_col: str = "text", mask: str = "[secret]", least_cost: float = 8.0) -> DataFrame:
    """The same rows and columns, with ``mask`` in place of each secret; overlapping ones share a mask."""
    place = docs.columns.index(text_col)

    def hidden(text: str | None) -> str | None:
        parts, done = [], 0
        for _, start, end, _ in secret_spans(text, ranks, least_cost) if text else []:
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                columns = list(batch.columns)
                columns[place] = pa.array([hidden(text.as_py()) for text in columns[place]], pa.string())
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(masked, docs.schema)
