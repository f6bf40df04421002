"""Comparing the members of groups in bounded blocks, and joining links into components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.session import fresh_folder


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    Later steps then start from files: lost executors cost no recomputation of what came
    before, and Spark knows the table's size when it chooses a join.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(members: DataFrame, group: list[str], member: str, weight: str, most_rows: int,
              most_weight: int) -> DataFrame:
    """Spread the members of each group over blocks so that every pair meets in exactly one block.

    A group is cut into as many chunks as keep a chunk near ``most_rows`` rows and
    ``most_weight`` in the column ``weight``. A block holds two chunks (or one, compared
    with itself), so no task ever holds a whole large group. Adds ``block`` (string, unique
    over all groups), ``chunk`` and ``cross`` (true where only pairs of different chunks count).
    """
    sizes = (members.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"), F.sum(weight).alias("_weight"))
             .withColumn("_chunks", F.greatest(F.ceil(F.col("_rows") / most_rows), F.ceil(F.col("_weight") / most_weight)))
             .where("_chunks > 1").select(*group, F.col("_chunks").cast("int").alias("_chunks")))
    chunks = F.coalesce("_chunks", F.lit(1))
    spread = (members.join(settle(sizes, "large-groups"), group, "left")
              .withColumn("chunk", F.pmod(F.xxhash64(member), chunks).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), (chunks - 1).cast("int")))))
    low, high = F.least("chunk", "_other"), F.greatest("chunk", "_other")
    return (spread.withColumn("block", F.concat_ws(":", *group, low, high))
            .withColumn("cross", low != high)
            .drop("_chunks", "_other"))


def each_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut a task's rows, sorted by ``block``, into one table for each block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("block")
        changed = np.flatnonzero(keys[1:].to_numpy(zero_copy_only=False) != keys[:-1].to_numpy(zero_copy_only=False)) + 1
        edges = [0, *changed.tolist(), batch.num_rows]
        if held and held[-1].column("block")[0].as_py() != keys[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges[:-1], edges[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def small_blocks_together(blocks: Iterable[pa.Table], most_rows: int) -> Iterator[pa.Table]:
    """Put neighbouring blocks into one table while it has at most ``most_rows`` rows, so that columns are converted once for many."""
    held: list[pa.Table] = []
    rows = 0
    for block in blocks:
        if held and rows + block.num_rows > most_rows:
            yield pa.concat_tables(held)
            held, rows = [], 0
        held.append(block)
        rows += block.num_rows
    if held:
        yield pa.concat_tables(held)


def smallest_linked(links: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the first node that it reaches by links."""
    reach = np.arange(len(links))
    linked = links | np.eye(len(links), dtype=bool)
    while True:
        nearest = np.where(linked, reach, len(links)).min(axis=1)
        nearest = nearest[nearest]
        if (nearest == reach).all():
            return reach
        reach = nearest


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``(id, component_id)`` for the nodes of ``edges (a, b)``.

    Alternates two steps until nothing changes: every node links its larger neighbours, then
    itself and its smaller ones, to the smallest neighbour it knows. Each step is a grouped
    minimum and a join, so a node with very many links is never gathered in one task, and the
    edges are written out after each round.
    """
    def canonical(df: DataFrame) -> DataFrame:
        return (df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = settle(canonical(edges), "edges")
    seen = state(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = settle(canonical(up), "edges")
        root = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            root.select("a", F.col("m").alias("b")))
        now = settle(canonical(down), "edges")
        if (after := state(now)) == seen:
            break
        seen = after
    leaves = now.groupBy("a").agg(F.min("b").alias("component_id")).withColumnRenamed("a", "id")
    roots = leaves.select(F.col("component_id").alias("id"), "component_id").distinct()
    return leaves.unionByName(roots)
