"""64-bit hashes of the words and word shingles of a text, computed with NumPy.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Those six and the letters A-Z are single bytes in UTF-8
that occur in no other character, so the work is done on bytes.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = 1 << 20  # bytes of words hashed at once, which bounds the working memory
_powers = np.cumprod(np.full(256, _BASE, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(length: int) -> np.ndarray:
    global _powers
    if length > len(_powers):
        _powers = np.cumprod(np.full(2 * length, _BASE, dtype=np.uint64))
    return _powers


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of ``text`` in order, blind to the case of A-Z."""
    raw = np.frombuffer(text, np.uint8)
    blank = np.ones(len(raw) + 2, np.bool_)
    np.logical_or(raw == 32, (raw >= 9) & (raw <= 13), out=blank[1:-1])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    out, first = [], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _STEP, side="right")))
        begin = starts[first]
        letters = raw[begin : ends[last - 1]]
        lengths = ends[first:last] - starts[first:last]
        powers = _powers_up_to(int(lengths.max()) + 1)
        lower = letters + ((letters >= 65) & (letters <= 90)).view(np.uint8) * np.uint8(32)
        offsets = starts[first:last] - begin
        spans = np.diff(np.append(offsets, len(letters)))
        place = np.arange(len(letters)) - np.repeat(offsets, spans)
        place[blank[begin + 1 : ends[last - 1] + 1]] = 0
        values = lower.astype(np.uint64) * powers[np.minimum(place, len(powers) - 1)]
        values[blank[begin + 1 : ends[last - 1] + 1]] = 0
        out.append(np.add.reduceat(values, offsets) + lengths.astype(np.uint64))
        first = last
    return mix(np.concatenate(out))


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``words`` words.

    A shorter text counts as one shingle; a text without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    n = len(hashes) - width + 1
    rolled = hashes[:n]
    for i in range(1, width):
        rolled = mix(rolled * _BASE + hashes[i : n + i])
    if width < words:
        rolled = mix(rolled + np.uint64(width))
    rolled = np.sort(rolled)
    return rolled[np.append(True, rolled[1:] != rolled[:-1])]
