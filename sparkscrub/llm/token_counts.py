"""Counting the tokens of texts with two tiers of known pre-tokens.

Merges never cross the space before a word, so a text's count is the sum over its words with
their spaces. A compact table with the counts of the most frequent words goes to every task; other
words are encoded where they occur, and a cache in the task remembers them. Only the sketch that
finds the frequent words is ever shuffled, one row from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.piece_model import PieceModel, WordPieces

FREQUENT_WORDS = 10_000
LONGEST_WORD = 24
BATCH_TEXTS = 500


def frequent_words(docs: DataFrame, text_col: str, most: int = FREQUENT_WORDS, share: float = 0.02, seed: int = 5) -> list[str]:
    """Words that are frequent in a random ``share`` of the rows, by a mergeable sketch of bounded size.

    They only decide which counts are known beforehand, so the result doesn't depend on them.
    """
    words = (docs.sample(share, seed).select(F.explode(F.split(text_col, "[ \n]")).alias("word"))
             .where(F.length("word").between(1, LONGEST_WORD)))
    top = words.agg(F.expr(f"approx_top_k(word, {most}, {8 * most})").alias("top")).first()["top"]
    return [row["item"] for row in top or []]


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096) -> DataFrame:
    """Count each whole text's tokens as the SentencePiece library gives them, without begin and end ids.

    Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    A null text counts as empty: no bytes, no tokens. Every row gives one row; other columns are
    ignored. Models whose merges may cross a word's start are encoded text by text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    loaded = PieceModel(model)
    words = frequent_words(texts, "text") if loaded.words_apart else []
    known = {f" {w}": len(ids) for w, ids in zip(words, loaded.library.encode(words))} if words else {}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = PieceModel(model)
        lengths = WordPieces(here, len, known)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                texts = batch.column("text").to_pylist()
                found = [sum(n) for n in lengths.of(texts)] if here.words_apart else [len(ids) for ids in here.library.encode(texts, num_threads=1)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64()),
                                                  pc.binary_length(batch.column("text")).cast(pa.int64())], ["id", "n_tokens", "n_bytes"])

    kind = docs.schema[id_col].dataType.simpleString()
    sizes = texts.mapInArrow(counted, f"id {kind}, n_tokens long, n_bytes long")
    return sizes.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
