"""Exact copies of texts, found by merging sorted runs of digests as a tree."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.groups import settle

FAN_IN = 16
#: A text counts as widespread if more than one in so many rows hold it; there are fewer such texts than this.
WIDESPREAD = 1000


def digest_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest)`` of each row: SHA-256 of the text in UTF-8 with A-Z lower-cased; null counts as empty."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [sha256((text or b"").lower()).digest() for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary())], ["id", "digest"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(digested, "id long, digest binary")


def null_id(largest: bool) -> int:
    """What stands for a null id while runs are merged: a number that gives way to any id."""
    return -2**63 if largest else 2**63 - 1


def merge_sorted(entries: DataFrame, largest: bool) -> DataFrame:
    """Merge neighbours of equal ``run`` and digest within each partition, which must be sorted by both.

    Of equal texts the largest (or smallest) id and the number of rows remain. Digests are compared whole.
    """
    better, names = np.maximum if largest else np.minimum, entries.columns

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            run, digest, best, size = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            digest = digest.astype("S32")
            if held:
                run, digest, best, size = (np.concatenate(pair) for pair in zip(held, (run, digest, best, size)))
            first = np.flatnonzero(np.concatenate(([True], (run[1:] != run[:-1]) | (digest[1:] != digest[:-1]))))
            entry = run[first], digest[first], better.reduceat(best, first), np.add.reduceat(size, first)
            held = [column[-1:] for column in entry]
            yield rows([column[:-1] for column in entry])
        if held:
            yield rows(held)

    def rows(entry: list[np.ndarray]) -> pa.RecordBatch:
        run, digest, best, size = entry
        whole = [value.ljust(32, b"\0") for value in digest.tolist()]  # numpy drops zeros at the end
        return pa.RecordBatch.from_arrays([pa.array(run), pa.array(whole, pa.binary()), pa.array(best), pa.array(size)], names)

    return entries.mapInArrow(merged, entries.schema)


def merge_runs(digests: DataFrame, largest: bool = True, fan_in: int = FAN_IN) -> DataFrame:
    """``(digest, best, size)`` of each distinct text, from the ``(id, digest)`` rows of all texts.

    Every partition first sorts its digests into a run without repeats. In each round, ``fan_in``
    neighbouring runs exchange their digests: each of the tasks that held them takes one range of digests
    from all of them and merges it. So a round leaves fewer, longer runs, each spread over more tasks,
    and no task ever holds more than its share. A text that very many rows hold is one entry in each run.
    """
    runs, no_id = digests.rdd.getNumPartitions(), null_id(largest)
    entries = merge_sorted(digests.sortWithinPartitions("digest").select(
        F.spark_partition_id().alias("run"), "digest", F.coalesce("id", F.lit(no_id)).alias("best"), F.lit(1).cast("long").alias("size")), largest)
    width = 1
    while width < runs:
        width *= fan_in
        start = F.conv(F.hex(F.substring("digest", 1, 3)), 16, 10).cast("long")
        share = F.floor(start * min(width, runs) / F.lit(2**24)).cast("int")
        run = F.floor(F.col("run") / fan_in).cast("int")
        entries = merge_sorted(entries.withColumns({"run": run, "share": share}).repartitionById(runs, F.pmod(F.col("run") * width + F.col("share"), F.lit(runs)))
                               .drop("share").sortWithinPartitions("run", "digest"), largest)
    return entries.drop("run")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", largest: bool = True) -> DataFrame:
    """Groups of equal texts: ``id_col, keep_id, group_size, kept, text_sha256``, one row for each row.

    Texts are equal when identical after lower-casing A-Z; null counts as empty, so null and empty texts
    are one group. Of each group the row with the largest id stays (or the smallest). Ids must be whole
    numbers; a null id stays only if no other row has its text, and rows that repeat both id and text share
    one decision. An empty table gives no rows; other columns are ignored.
    """
    digests = settle(digest_texts(docs, id_col, text_col), "digests")
    texts = settle(merge_runs(digests, largest), "distinct-texts")
    copied = texts.where("size > 1")
    total = texts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Rows of widespread texts would all meet in one task; these texts are few, so they are sent to the rows instead.
    widespread = F.broadcast(copied.where(F.col("size") * WIDESPREAD > total))
    others = copied.where(F.col("size") * WIDESPREAD <= total)
    joined = digests.join(widespread, "digest").unionByName(
        digests.join(widespread, "digest", "left_anti").join(others, "digest", "left"), allowMissingColumns=True)
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.nullif("best", F.lit(null_id(largest))))
    return joined.select(F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", largest: bool = True) -> DataFrame:
    """The rows of ``docs`` without those whose text another row holds that stays instead."""
    gone = exact_groups(docs, id_col, text_col, largest).where("not kept").select(F.col(id_col).alias("_gone")).distinct()
    return docs.join(gone, F.col(id_col).cast("long").eqNullSafe(F.col("_gone")), "left_anti")
