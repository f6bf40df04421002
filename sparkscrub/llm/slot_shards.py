"""Sharding over fixed virtual slots.

Every record hashes into one of a few thousand slots, and never leaves it. A small versioned map
says which shard holds which slot; balancing and growing edit the map, and only the slots that it
moves have to be copied.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkscrub.functions import qcol

SLOTS = 8192


def slot_of(key: str | Column, slots: int = SLOTS) -> Column:
    """The fixed virtual slot of a record."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: str, size: str) -> list[tuple[int, int, int]]:
    """``(slot, bytes, rows)`` of each slot in use: at most as many as there are slots, whatever the input."""
    return [tuple(r) for r in records.groupBy(slot).agg(F.sum(size), F.count(F.lit(1))).orderBy(slot).collect()]


def assign_slots(sizes: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """A first map: the largest slot that is left goes to the shard with the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot, size, _ in sorted(sizes, key=lambda s: (-s[1], s[0])):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def rebalance(placed: dict[int, int], sizes: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """An edited map for new sizes or more shards, which moves few slots.

    Again and again the fullest shard gives the emptiest its largest slot that is smaller than
    their difference, until no such move is left. Slots without a shard go to the emptiest first.
    """
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    loads = [0] * shards
    for slot, size, _ in sorted(sizes, key=lambda s: (-s[1], s[0])):
        shard = placed.get(slot, shards)
        shard = shard if shard < shards else loads.index(min(loads))
        held[shard].append((size, slot))
        loads[shard] += size
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        moving = max((s for s in held[full] if 0 < s[0] < loads[full] - loads[empty]), default=None)
        if moving is None:
            return {slot: shard for shard, slots in enumerate(held) for _, slot in slots}
        held[full].remove(moving)
        held[empty].append(moving)
        loads[full] -= moving[0]
        loads[empty] += moving[0]


def save_map(spark: SparkSession, placed: dict[int, int], folder: str, version: int) -> DataFrame:
    """Write one version of the slot map to its own folder and return it: ``version, slot, shard``.

    A version is written once; a second write of the same version fails.
    """
    rows = [(version, slot, shard) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, "version int, slot int, shard int").coalesce(1).write.parquet(f"{folder}/version={version}")
    return load_map(spark, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}").withColumn("version", F.lit(version))


def shard_records(records: DataFrame, folder: str, shards: int = 40, id_col: str = "doc_id", size_col: str = "size",
                  slots: int = SLOTS) -> DataFrame:
    """Put every record into a shard so that the shards' bytes are near equal; adds ``virtual_slot``, ``shard`` and ``position``.

    The slot map is written to ``folder`` as version 1. ``position`` counts a shard's records from
    0 without gaps, slot after slot; a slot is one task's work at most. Rows with equal ids share a
    slot. A null id is a value like any other. Columns of ``records`` with the names of the three
    new ones are replaced; all others stay.
    """
    spark = records.sparkSession
    kept = [c for c in records.columns if c not in ("virtual_slot", "shard", "position")]
    placed = records.select(F.struct(*map(qcol, kept)).alias("record"), slot_of(F.col(id_col), slots).alias("virtual_slot"),
                            F.col(id_col).alias("id"), F.col(size_col).alias("size"))
    sizes = slot_sizes(placed, "virtual_slot", "size")
    shard_of = assign_slots(sizes, shards)
    save_map(spark, shard_of, folder, 1)
    before, offsets = [0] * shards, []
    for slot, _, rows in sizes:
        offsets.append((slot, shard_of[slot], before[shard_of[slot]]))
        before[shard_of[slot]] += rows
    starts = spark.createDataFrame(offsets, "virtual_slot int, shard int, start long")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "size"))
    return (placed.withColumn("place", place).join(F.broadcast(starts), "virtual_slot")  # one row per slot at most
            .select("record.*", "virtual_slot", "shard", (F.col("start") + F.col("place") - 1).alias("position")))


def write_shards(docs: DataFrame, slot_map: DataFrame, path: str, id_col: str = "doc_id", slots: int = SLOTS) -> None:
    """Write whole records to one folder per shard, as the map says; slots are the unit of work.

    A column ``shard`` of ``docs`` gives way to the shard in the map.
    """
    kept = [c for c in docs.columns if c != "shard"]
    slotted = docs.select(F.struct(*map(qcol, kept)).alias("record"), slot_of(F.col(id_col), slots).alias("slot"))
    (slotted.join(F.broadcast(slot_map.select("slot", "shard")), "slot").repartition("shard", "slot")  # one row per slot at most
     .select("record.*", "shard").write.partitionBy("shard").parquet(path))
