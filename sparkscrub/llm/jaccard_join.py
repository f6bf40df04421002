"""Texts whose word shingles overlap almost completely, found by vertical partitioning.

The shingles of all texts have one global order: those that a sample shows to be frequent come
last, and within each of the two parts hashes decide. Of two sets that are similar enough, the
first shingles always have one in common, so texts meet only on those. The order is cut into
fragments. Each fragment of the texts that met goes to a task of its own, which counts what every two
of them share there; the sums of those counts over the fragments are the overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.groups import components, each_block, in_blocks, settle, smallest_linked
from sparkscrub.llm.shingles import mix, shingle_set

SAMPLE_SHARE = 0.05
MARK_BITS = 24
SKETCH_BITS = 1024
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1_000_000
COUNTED_CELLS = 4_000_000
#: Where the hashes of the rare shingles, and those of the frequent ones, are cut into fragments.
FRAGMENT_EDGES = np.array([1, 2], np.uint64) * np.uint64(2**64 // 3)


def in_order(grams: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A set's rare shingles and its frequent ones: together, the set in the global order."""
    late = (frequent[grams >> np.uint64(64 - MARK_BITS + 3)] >> ((grams >> np.uint64(64 - MARK_BITS)) & np.uint64(7)).astype(np.uint8)) & 1
    return grams[late == 0], grams[late == 1]


def first_shingles(grams: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The start of a set in the global order, long enough to share a shingle with every set that is similar enough.

    Of two linked sets each holds at least ``percent`` of the other's shingles. So if the sets' first
    ``n - percent * n + 1`` shingles had none in common, too few would be left to share.
    """
    if not len(grams):
        return grams
    wanted = len(grams) - -(-percent * len(grams) // 100) + 1
    rare, late = in_order(grams, frequent)
    return rare[:wanted] if len(rare) >= wanted else np.concatenate((rare, late[:wanted - len(rare)]))


def bit_words(marks: DataFrame, word: str, bit: str) -> DataFrame:
    """Words of 64 bits, numbered by ``word``, in which the bits named by ``bit`` are set."""
    return marks.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col(bit).cast("int"))).alias("_bits"))


def frequent_shingles(texts: DataFrame, words: int, shingles: int) -> np.ndarray:
    """A table of ``2 ** MARK_BITS`` bits, set for the leading bits of shingles that are frequent in a random ``SAMPLE_SHARE`` of the texts.

    Frequent means more often than the sampled shingles fall on a bit on average. While they are fewer
    than the bits, a shingle that the sample holds at all is frequent; later the bar rises, so that the
    table doesn't fill up. ``shingles`` is their number in all texts. The table only shapes the order, so
    neither the sample nor shingles with equal leading bits affect the result.
    """
    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                grams = np.concatenate([shingle_set(text.as_py(), words) for text in batch.column("text").slice(start, 100)])
                marks, times = np.unique((grams >> np.uint64(64 - MARK_BITS)).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(marks // 64), pa.array(marks % 64), pa.array(times)], ["word", "bit", "times"])

    least = 1 + int(SAMPLE_SHARE * shingles) // (1 << MARK_BITS)
    marks = texts.sample(SAMPLE_SHARE, 3).mapInArrow(leading, "word long, bit long, times long").repartition("word")
    found = bit_words(marks.groupBy("word", "bit").agg(F.sum("times").alias("times")).where(F.col("times") >= least), "word", "bit").toArrow()
    table = np.zeros((1 << MARK_BITS) // 64, "<i8")
    table[found.column("word").to_numpy()] = found.column("_bits").to_numpy()
    return table.view(np.uint8)


def parity_sketch(grams: np.ndarray) -> bytes:
    """For each part of the hashes, whether a set has an odd number of shingles there.

    There are ``SKETCH_BITS`` parts, or for a larger set the next power of two from its size on, so
    that the sketches of large sets tell as much as those of small ones.
    """
    parts = max(SKETCH_BITS, 1 << (len(grams) - 1).bit_length()) if len(grams) else SKETCH_BITS
    return np.packbits(np.bincount((grams & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1, bitorder="little").tobytes()


def may_link(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be linked to another one of these.

    Each shingle that only one of two sets has changes one bit between their sketches, so linked
    sets never differ in more bits than they may differ in shingles. A longer sketch is folded to the
    length of the shorter one, which gives the sketch that its set would have at that length.
    """
    lengths = np.array([len(s) for s in sketches])
    found = np.zeros(len(sketches), bool)
    for length in np.unique(lengths):
        here = np.flatnonzero(lengths >= length)
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint8).reshape(-1, length)) for i in here])
        bits = np.unpackbits(folded, axis=1).astype(np.float32)
        own = lengths[here] == length
        ones = bits.sum(axis=1)
        differing = ones[own][:, None] + ones[None, :] - 2 * (bits[own] @ bits.T)
        possible = differing * (100 + percent) <= (100 - percent) * (sizes[here][own][:, None] + sizes[here][None, :])
        possible[np.arange(own.sum()), np.flatnonzero(own)] = False
        found[here[own]] |= possible.any(axis=1)
        found[here] |= possible.any(axis=0)
    return found


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share. Sets of any size are counted in bounded memory."""
    sizes = np.array([len(s) for s in sets])
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate(([True], grams[1:] != grams[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    kept = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[kept]], owner[kept]
    total = np.zeros((len(sets), len(sets)), np.int64)
    width = min(max(1, COUNTED_CELLS // len(sets)), int(shared.sum()) or 1)
    for start in range(0, int(shared.sum()), width):
        here = slice(*np.searchsorted(column, (start, start + width)))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[here], column[here] - start] = 1
        total += np.rint(has @ has.T).astype(np.int64)
    return total


def only_marked(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is in the first column of ``ids``, and a few others, without a shuffle.

    The ids set bits in a table of fixed size, ``2 ** MARK_BITS`` bits in words of 64, which every task gets.
    So a join on the ids that follows shuffles little else than the rows that it needs.
    """
    def at(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << MARK_BITS))

    marks = ids.select(at(ids.columns[0]).alias("_at")).select(F.floor(F.col("_at") / 64).alias("_word"), (F.col("_at") % 64).alias("_bit"))
    words = bit_words(marks, "_word", "_bit")
    return (rows.withColumn("_at", at(id_col)).withColumn("_word", F.floor(F.col("_at") / 64)).join(F.broadcast(words), "_word")
            .where(F.call_function("getbit", F.col("_bits"), (F.col("_at") % 64).cast("int")) == 1).drop("_at", "_word", "_bits"))


def jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                 percent: int = 90) -> DataFrame:
    """Group texts linked by ``100 * |A and B| >= percent * |A or B|`` over their distinct word shingles.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id reachable by links,
    itself included. A-Z are lower-cased; words end at ASCII white space. A text of fewer than
    ``words`` words has one shingle, all of them. Null, empty and blank texts have no shingle and
    link with nothing. Every row gives one row; rows that share an id share its component, and a
    null id has none. Other columns are ignored.

    Equal sets are one class, compared once. The search shuffles the first shingles of each set with
    its id. Of the texts that met, short sketches tell which can't be similar. Only the others are
    shuffled, as the fragments of their sets.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch.column("text"):
                grams = shingle_set(text.as_py(), words)
                sizes.append(len(grams))
                sums = [int(mix(grams + np.uint64(s)).sum(dtype=np.uint64)) for s in (1, 2)] if len(grams) else []
                digests.append(f"{len(grams):x}-{sums[0]:x}-{sums[1]:x}" if sums else None)
                sketches.append(parity_sketch(grams))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                                              pa.array(sketches, pa.binary())], ["id", "n_shingles", "same", "sketch"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
                keys = [first_shingles(grams, frequent, percent) for grams in sets]
                times = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat([len(grams) for grams in sets], times)),
                     pa.array(np.repeat(batch.column("id").to_numpy(), times))], ["key", "size", "id"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts that met, each with the first of its run; rows come in order of key, size and id.

        A run ends with its key, or where the next set is too large to be similar to any set before it.
        """
        last_key, last_size, last_first = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, sizes, ids = (batch.column(c).to_numpy() for c in ("key", "size", "id"))
            before = np.concatenate(([last_size], sizes[:-1]))
            new = np.concatenate(([keys[0] != last_key], keys[1:] != keys[:-1])) | (100 * before < percent * sizes)
            first = np.concatenate(([last_first], ids[new]))[np.cumsum(new)]
            last_key, last_size, last_first = keys[-1], sizes[-1], first[-1]
            later = ids != first
            pairs = np.unique(np.stack([first[later], ids[later]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["first", "rep"])

    found = settle(texts.mapInArrow(described, "id long, n_shingles long, same string, sketch binary"), "shingle-sets")
    classes = settle(found.where("same is not null and id is not null").groupBy("same").agg(
        F.min("id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "equal-sets")
    frequent = frequent_shingles(texts, words, found.agg(F.sum("n_shingles")).first()[0] or 0)
    first = only_marked(texts.where("id is not null"), classes.select("rep"), "id")  # copies needn't meet again
    keys = first.select("id", "text").mapInArrow(keyed, "key long, size long, id long")
    pairs = settle(keys.repartition("key").sortWithinPartitions("key", "size", "id").mapInArrow(met, "first long, rep long").distinct(), "texts-met")
    pairs = pairs.unionByName(pairs.select("first", F.col("first").alias("rep")).distinct()).join(classes.drop("same"), "rep")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in each_block(batches):
            some = may_link(block.column("sketch").to_pylist(), block.column("n_shingles").to_numpy(), percent)
            yield from block.select(["block", "rep"]).filter(pa.array(some)).to_batches()

    spread = in_blocks(pairs, ["first"], "rep", "n_shingles", BLOCK_TEXTS, BLOCK_SHINGLES).select("block", "rep", "n_shingles", "sketch")
    blocks = settle(spread.repartition("block").sortWithinPartitions("block").mapInArrow(likely, "block string, rep long"), "text-blocks")

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                rows, names, nodes, parts = [], [], [], []
                for row, (block, rep, text) in enumerate(zip(*map(batch.column, ("block", "rep", "text")))):
                    grams = shingle_set(text.as_py(), words)
                    node = int(mix(mix(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(rep.as_py() % 2**64)).view(np.int64)[0])
                    cut = [part for some in in_order(grams, frequent) for part in np.split(some, np.searchsorted(some, FRAGMENT_EDGES))]
                    for place, part in enumerate(cut):
                        if len(part):
                            rows.append(row)
                            names.append(f"{block}/{place}")
                            nodes.append(node)
                            parts.append(part)
                if parts:
                    ends = pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(names), batch.column("rep").take(pa.array(rows)), pa.array(nodes, pa.int64()),
                                                      pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts).view(np.int64)))], ["block", "rep", "node", "grams"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the sets of a block share in one fragment, as one row: the upper half of a matrix.

        A node is a set under an id; rows may repeat it, and an id may have several.
        """
        for part in each_block(batches):
            nodes, rows = np.unique(part.column("node").to_numpy(), return_index=True)
            grams = part.column("grams").combine_chunks()
            sets = [grams[int(row)].values.to_numpy().view(np.uint64) for row in rows]
            common = overlaps(sets)[np.triu_indices(len(sets), 1)].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column("block")[0].as_py().rpartition("/")[0]]), pa.array([part.column("rep").to_numpy()[rows]], pa.list_(pa.int64())), pa.array([nodes], pa.list_(pa.int64())),
                 pa.array([[len(grams) for grams in sets]], pa.list_(pa.int64())), pa.array([common.tobytes()], pa.binary())],
                ["block", "reps", "nodes", "sizes", "common"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum each pair's counts over the fragments, and link every set to the smallest that it reaches in its block."""
        for block in each_block(batches):
            owned = [np.array(n) for n in block.column("nodes").to_pylist()]
            nodes, rows = np.unique(np.concatenate(owned), return_index=True)
            ids = np.concatenate(block.column("reps").to_pylist())[rows]
            sizes, common = np.zeros(len(ids), np.int64), np.zeros((len(ids), len(ids)), np.int64)
            for own, lengths, counts in zip(owned, block.column("sizes").to_pylist(), block.column("common").to_pylist()):
                at = np.searchsorted(nodes, own)
                sizes[at] += lengths
                one, other = np.triu_indices(len(own), 1)
                common[at[one], at[other]] += np.frombuffer(counts, np.int32)
            order = np.argsort(ids, kind="stable")
            ids, sizes, common = ids[order], sizes[order], (common + common.T)[np.ix_(order, order)]
            links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
            reach = smallest_linked(links)
            moved = np.flatnonzero(reach != np.arange(len(ids)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[reach[moved]])], ["a", "b"])

    needed = only_marked(texts, blocks.select("rep"), "id").withColumnRenamed("id", "rep")
    parts = blocks.join(needed, "rep").select("block", "rep", "text").mapInArrow(fragments, "block string, rep long, node long, grams array<long>")
    shared = (parts.repartition("block").sortWithinPartitions("block")
              .mapInArrow(counted, "block string, reps array<long>, nodes array<long>, sizes array<long>, common binary"))
    edges = shared.repartition("block").sortWithinPartitions("block").mapInArrow(linked, "a long, b long")
    joined = components(spark, edges)
    named = settle(classes.join(joined, classes.rep == joined.id, "left")
                   .select("same", F.coalesce("component_id", "rep").alias("component_id")), "text-components")
    return (found.select("id", "n_shingles", "same").join(named, "same", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
