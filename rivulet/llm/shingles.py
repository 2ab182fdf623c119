"""Word shingles of texts as 64-bit hashes, computed for many bytes at once."""

from __future__ import annotations

import numpy as np

#: White space that separates words, and a random value for each byte; capital ASCII letters share theirs with small ones.
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
_BLOCK = 1 << 16


def _powers() -> np.ndarray:
    out = np.empty(_BLOCK, np.uint64)
    x = 1
    for k in range(_BLOCK):
        out[k] = x
        x = x * _BASE & 0xFFFFFFFFFFFFFFFF
    return out


_POWERS = _powers()


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word, of its bytes and their places in it."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~_GAP[raw], [False]])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    if lengths.max() >= _BLOCK:  # places of very long words start anew and are told apart by their block
        values = _BYTE[raw[inside[1:-1]]] * _POWERS[place % _BLOCK] * mix(place.astype(np.uint64) // _BLOCK + np.uint64(1))
    else:
        values = _BYTE[raw[inside[1:-1]]] * _POWERS[place]
    return mix(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def shingles(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        found = mix(found * np.uint64(_BASE) + words[k:len(words) - width + 1 + k])
    return np.unique(found)
