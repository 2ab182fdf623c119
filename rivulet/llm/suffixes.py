"""Suffix arrays of byte strings by induced sorting, with array operations.

A suffix is smaller-type if it is smaller than the one after it. The leftmost
smaller ones are sorted first, by their substrings and, where those are equal, by the
string of their ranks; the order of all other suffixes follows from them in two passes
over the buckets of first bytes.
"""

from __future__ import annotations

import numpy as np


def _places(n: int) -> type:
    """The smallest type for places in a text of ``n`` bytes."""
    return np.int32 if n < 1 << 31 else np.int64


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one."""
    n = len(text)
    step = np.sign(text[1:].astype(np.int16) - text[:-1])
    place = np.where(step != 0, np.arange(n - 1, dtype=_places(n)), _places(n)(n))
    following = np.minimum.accumulate(place[::-1])[::-1]  # where the next different byte is
    return np.append(np.where(following < n, step[np.minimum(following, n - 2)] > 0, False), False)


def _induce(text: np.ndarray, smaller: np.ndarray, sorted_lms: np.ndarray) -> np.ndarray:
    """All suffixes, in the order that the order of ``sorted_lms`` gives them."""
    n = len(text)
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    used = np.flatnonzero(counts)
    array = np.full(n, -1, _places(n))
    by_byte = sorted_lms[np.argsort(text[sorted_lms], kind="stable")]
    seeds = np.split(by_byte, np.cumsum(np.bincount(text[by_byte], minlength=256))[:-1])

    def spread(found: np.ndarray, larger: bool, fill: np.ndarray) -> None:
        """Puts the suffixes one byte longer than ``found`` at the next free places of their buckets."""
        found = found[found > 0] - 1
        found = found[smaller[found] != larger]
        if len(found):
            first = text[found]
            order = np.argsort(first, kind="stable")
            found, first = found[order], first[order]
            place = np.arange(len(first)) - np.searchsorted(first, first)
            array[fill[first] + (place if larger else -1 - place)] = found
            fill += np.bincount(first, minlength=256) * (1 if larger else -1)

    heads = ends - counts
    if not smaller[n - 1]:  # the end of the text is smaller than any byte
        array[heads[text[n - 1]]] = n - 1
        heads[text[n - 1]] += 1
    for byte in used:
        done = ends[byte] - counts[byte]
        while done < heads[byte]:
            done, found = heads[byte], array[done:heads[byte]].copy()
            spread(found, True, heads)
        spread(seeds[byte], True, heads)
    tails = ends.copy()
    for byte in used[::-1]:
        done = ends[byte]
        while done > tails[byte]:
            done, found = tails[byte], array[tails[byte]:done][::-1].copy()
            spread(found, False, tails)
        larger = array[ends[byte] - counts[byte]:heads[byte]]
        spread(larger[::-1], False, tails)
    return array


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` (uint8), sorted by at least their first ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = _smaller(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(lms):
        return _induce(text, smaller, lms)
    ordered = _induce(text, smaller, lms)
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    ordered = ordered[is_lms[ordered]]
    stops = np.append(lms[1:] + 1, n)
    at = np.searchsorted(lms, ordered)
    length = stops[at] - ordered
    same = np.append(False, length[1:] == length[:-1])
    rows, k = np.flatnonzero(same), 0
    while len(rows):  # equal substrings in the order get equal ranks
        differ = text[ordered[rows] + k] != text[ordered[rows - 1] + k]
        same[rows[differ]] = False
        k += 1
        rows = rows[~differ & (length[rows] > k)]
    names, reach = np.empty(len(lms), np.int64), 1
    names[at] = np.cumsum(~same)
    while reach < depth and names.max() < len(lms):
        nexts = np.append(names[reach:], np.zeros(min(reach, len(names)), np.int64))[:len(names)]
        keys = names * (len(lms) + 1) + nexts
        names = np.unique(keys, return_inverse=True)[1] + 1
        reach *= 2
    return _induce(text, smaller, lms[np.argsort(names, kind="stable")])
