"""Word shingles of whole texts as sorted 64-bit hashes, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and ranges are even."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, A-Z lower-cased; words end at ASCII white space.

    A word's hash sums one pseudo-random value for each of its bytes and their places.
    """
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(WHITE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    letters = data[~WHITE[data]]
    values = mix((place.astype(np.uint64) << np.uint64(8)) + letters + np.uint64(1))
    return mix(np.add.reduceat(values, firsts))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of a text as sorted hashes.

    A text of fewer words has one shingle, all its words; a text without words, or null,
    has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    count = len(hashes) - width + 1
    rolled = np.full(count, width, np.uint64)
    for i in range(width):
        rolled = mix(rolled + hashes[i:count + i])
    rolled.sort()
    return rolled if count == 1 else rolled[np.concatenate(([True], rolled[1:] != rolled[:-1]))]
