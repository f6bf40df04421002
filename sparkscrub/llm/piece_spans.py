"""Encoding texts into SentencePiece ids with the span of source bytes behind every piece."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.piece_model import PieceModel, WordPieces

BATCH_CHARS = 2_000_000


def aligned(text: str, model: PieceModel) -> tuple[bytes, np.ndarray]:
    """The normalised text, and for each of its bytes the source byte where it comes from.

    The longest prefix known to the character map is replaced first; all bytes of a replacement
    come from the start of what it replaces. Spaces then become the mark of a space, runs of
    them shrink to one and edges lose theirs where the model asks for it, and the mark that
    starts every text comes from byte 0. One more entry holds the length of the source.
    """
    source = np.frombuffer(text.encode(), np.uint8)
    origin = np.arange(len(source), dtype=np.int32)
    replaced = model.map.pieces(text)
    if replaced:
        chunks, places, last = [], [], 0
        for start, end, new in replaced:
            chunks += [source[last:start], np.frombuffer(new, np.uint8)]
            places += [origin[last:start], np.full(len(new), start, np.int32)]
            last = end
        source, origin = np.concatenate([*chunks, source[last:]]), np.concatenate([*places, origin[last:]])
    if model.squeeze:
        space = source == 0x20
        keep = ~space | ~np.concatenate(([True], space[:-1]))
        source, origin = source[keep], origin[keep]
        if len(source) and source[-1] == 0x20:
            source, origin = source[:-1], origin[:-1]
    if model.prefix and len(source):
        source, origin = np.concatenate(([np.uint8(0x20)], source)), np.concatenate(([np.int32(0)], origin))
    mark = np.frombuffer(model.mark, np.uint8)
    space = source == 0x20
    width = np.where(space, len(mark), 1)
    out, marked = np.repeat(source, width), np.repeat(space, width)
    out[marked] = np.tile(mark, int(space.sum()))
    return out.tobytes(), np.append(np.repeat(origin, width), np.int32(len(text.encode())))


def piece_ends(text: str, ids: np.ndarray, model: PieceModel) -> np.ndarray:
    """Where each piece ends in the normalised text."""
    lengths = model.lengths[ids]
    if model.unknown in ids:  # an unknown piece is as long as the text that it stands for
        names = model.library.encode(text, out_type=str)
        lengths = np.array([1 if model.library.is_byte(int(i)) else len(n.encode()) for i, n in zip(ids, names, strict=True)])
    return np.cumsum(lengths)


def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; after each, memory that Arrow no longer uses returns to the system.

    Python workers outlive their tasks, and would keep it while other steps run beside them.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def encode_spans(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text exactly as the SentencePiece library does, without begin and end ids.

    Where the model's merges can't cross the start of a word, each distinct word is encoded once.

    Returns ``id_col``, ``ids``, ``starts`` and ``ends`` (the source bytes that each piece covers) and
    ``decoded``, what the library makes of the ids. Pieces of one source character that are bytes
    of a replacement share its start. A null text counts as empty and has no piece. Every row gives
    one row; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = PieceModel(model)
        words = WordPieces(loaded, lambda ids: np.array(ids, np.int32).tobytes()) if loaded.words_apart else None
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, end, size = [], start, 0
                while end < batch.num_rows and (size < BATCH_CHARS or end == start):
                    texts.append(batch.column("text")[end].as_py())
                    size += len(texts[-1])
                    end += 1
                if words:
                    found = [np.frombuffer(b"".join(parts), np.int32) for parts in words.of(texts)]
                else:
                    found = [np.array(ids, np.int32) for ids in loaded.library.encode(texts, num_threads=1)]
                starts, ends = [], []
                for text, ids in zip(texts, found):
                    normal, origin = aligned(text, loaded)
                    stops = piece_ends(text, ids, loaded)
                    if (stops[-1] if len(stops) else 0) != len(normal):
                        raise ValueError("the pieces of a text don't add up to its normalised form")
                    starts.append(origin[np.concatenate(([0], stops[:-1]))] if len(stops) else stops.astype(np.int32))
                    ends.append(origin[stops] if len(stops) else stops.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, end - start), *(pa.array(x, pa.list_(pa.int32())) for x in (found, starts, ends)),
                     pa.array([loaded.library.decode(ids.tolist()) for ids in found], pa.string())],
                    ["id", "ids", "starts", "ends", "decoded"])
                start = end

    kind = docs.schema[id_col].dataType.simpleString()
    spans = texts.mapInArrow(lambda batches: give_back(encoded(batches)), f"id {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string")
    return spans.withColumnRenamed("id", id_col)
