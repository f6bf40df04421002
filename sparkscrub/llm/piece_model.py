"""What a SentencePiece model file says about normalising and splitting text."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
KEPT_WORDS = 600_000
KEPT_LENGTH = 64
V = TypeVar("V")


def read_model(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file, by default ``name`` in the folder ``$TOKENIZER_DIR``. It is small and travels with the task."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class CharacterMap:
    """The compiled character map of a model: replaces the longest prefix that it knows, again and again.

    The map is a double-array trie over UTF-8 bytes; a leaf holds where the replacement starts in a
    block of strings that end with a zero byte. An empty map changes nothing.
    """

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.strings = compiled[4 + size:]
        self.starts: dict[str, bool] = {}

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``data`` from ``at`` on."""
        unit = self.units[0]
        node = (unit >> 10) << ((unit & 0x200) >> 6)
        found = None
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= (unit >> 10) << ((unit & 0x200) >> 6)
            if unit & 0x100:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        return found and (found[0], self.strings[found[1]:self.strings.index(b"\0", found[1])])

    def may_start(self, character: str) -> bool:
        """Whether some key starts with this character."""
        if character not in self.starts:
            unit, known = self.units[0], True
            node = (unit >> 10) << ((unit & 0x200) >> 6)
            for byte in character.encode():
                unit = self.units[node ^ byte]
                known = known and unit & 0x800000FF == byte
                if not known:
                    break
                node ^= byte ^ ((unit >> 10) << ((unit & 0x200) >> 6))
            self.starts[character] = known
        return self.starts[character]

    def pieces(self, text: str) -> list[tuple[int, int, bytes]]:
        """``(start, end, replacement)`` of each replaced span of the text's bytes, in order."""
        if not self.units:
            return []
        starts = "".join(c for c in set(text) if self.may_start(c))
        if not starts:
            return []
        data, out, done, byte_at, char_at = text.encode(), [], 0, 0, 0
        for match in re.finditer(f"[{re.escape(starts)}]", text):
            byte_at += len(text[char_at:match.start()].encode())
            char_at = match.start()
            if byte_at >= done and (found := self.longest(data, byte_at)):
                done = byte_at + found[0]
                out.append((byte_at, done, found[1]))
        return out


class PieceModel:
    """A loaded model with its normalisation rules."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trained = proto.normalizer_spec, proto.trainer_spec
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.mark = SPACE.encode() if rules.escape_whitespaces else b" "
        if trained.treat_whitespace_as_suffix or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with white space as a suffix or with user-defined pieces are not supported")
        self.unknown = self.library.unk_id()
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int32)
        pieces = [p.piece for p in proto.pieces if p.type != p.BYTE]
        #: Merges never join what stands before a space with the space, nor a line break with anything.
        self.words_apart = (trained.model_type == trained.BPE and not self.map.units and self.prefix and not self.squeeze
                            and rules.escape_whitespaces and not any(SPACE in p.lstrip(SPACE) for p in pieces))
        self.lines_apart = self.words_apart and trained.byte_fallback and SPACE in pieces and not any("\n" in p for p in pieces)


class WordPieces(Generic[V]):
    """What ``value`` makes of the ids of each word, for models that keep words apart.

    A word comes with the spaces or the line break before it. Words that are new to a batch of
    texts are encoded together and remembered, in bounded memory; ``known`` is never forgotten.
    """

    def __init__(self, model: PieceModel, value: Callable[[list[int]], V], known: dict[str, V] | None = None) -> None:
        self.model, self.value, self.known = model, value, known or {}
        self.seen = dict(self.known)
        self.cut = re.compile(r" +[^ \n]*|\n[^ \n]*" if model.lines_apart else r" +[^ ]*").findall

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word. The library puts a space of its own before what it encodes."""
        found = self.model.library.encode([w if w[0] == "\n" else w[1:] for w in words], num_threads=1)
        alone = [self.model.library.piece_to_id(SPACE)]
        return [ids[1:] if w[0] == "\n" else ids or alone for w, ids in zip(words, found)]

    def of(self, texts: list[str]) -> Iterator[Iterator[V]]:
        """The values of the words of each text, in order."""
        cut = [self.cut(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        new = set().union(*cut).difference(self.seen)
        if len(self.seen) + len(new) > KEPT_WORDS:
            self.seen = dict(self.known)
            new = set().union(*cut).difference(self.seen)
        new = list(new)
        self.seen.update(zip(new, map(self.value, self.encode(new))))
        yield from (map(self.seen.__getitem__, words) for words in cut)
        for word in new:
            if len(word) > KEPT_LENGTH:
                del self.seen[word]
