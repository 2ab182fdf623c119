"""Runs of repeated words in texts: stretches that say the same few words over and over.

A run is a stretch of words with a smallest period of q words that no neighbouring word
extends; it counts if it is long enough and holds its period several times. Runs are found
with a dictionary of basic factors: for each power of two, every place where a factor of
that many words starts gets the factor's name. Successor occurrences that lie in a window
of twice the factor's length form progressions, and their distance is the period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.corpus import ship_code

#: A run has at least this many words, and its period this many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Bytes of text that are searched together, which bounds the memory of a task.
BYTES_AT_ONCE = 4 << 20

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])
FOUND = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def word_runs(words: np.ndarray, owner: np.ndarray, least_words: int = LEAST_WORDS,
              least_times: int = LEAST_TIMES) -> np.ndarray:
    """Runs in texts laid end to end, as rows of start, length and period in ascending order.

    ``words`` numbers the words from 0 and ``owner`` numbers the texts they are from; no run crosses two texts.

    With factors at least as long as the period, the next occurrence within a run is exactly one period away, so
    places in a row with the same distance are one whole run. Factors that occur once are left out of longer ones.
    """
    found = [np.empty((0, 3), np.int64)]
    at, size = np.arange(len(words)), 1
    key = owner * (words.max(initial=0) + 1) + words
    longest = np.bincount(owner).max(initial=0)
    while len(at) and least_times * size < 2 * longest:
        order = np.argsort(key, kind="stable")
        place, key = at[order], key[order]
        again = np.append(False, key[1:] == key[:-1])

        distance = np.append(place[1:] - place[:-1], 0)
        near = np.append(again[1:], False) & (distance <= size)
        start, order = place[near], np.argsort(place[near])
        start, period = start[order], distance[near][order]
        first = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(period) != 0))) if len(start) else []
        if len(first):
            last = np.append(first[1:], len(start)) - 1
            period = period[first]
            length = start[last] + period + size - start[first]
            enough = length >= np.maximum(least_words, least_times * period)
            found.append(np.stack([start[first], length, period], axis=1)[enough])

        name = np.full(len(words), -1)
        name[place] = np.cumsum(~again)
        several = again | np.append(again[1:], False)
        name[place[~several]] = -1
        at = np.sort(place[several])
        at = at[at + size < len(words)]
        at = at[name[at + size] >= 0]
        key = name[at] * (len(words) + 1) + name[at + size]
        size *= 2
    return np.unique(np.concatenate(found), axis=0)


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Cuts a batch where its texts reach ``BYTES_AT_ONCE``."""
    block = np.cumsum(sizes) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
    return (slice(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if a < b)


def _search(texts: list[bytes]) -> pa.Array:
    split = [t.split() for t in texts]  # bytes are split at ASCII white space only
    sizes = np.array([len(w) for w in split])
    stops = np.cumsum(sizes)
    words = np.empty(stops[-1], object)
    words[:] = [w for part in split for w in part]
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = word_runs(pd.factorize(words)[0], owner) if len(words) else np.empty((0, 3), np.int64)
    start, length, period = runs.T

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    dropped = np.cumsum(change[:-1]) > 0
    holder = owner[start]
    shorter = set(holder.tolist())
    collapsed = [b" ".join(words[a:b][~dropped[a:b]] if k in shorter else part).decode("utf-8")
                 for k, (part, a, b) in enumerate(zip(split, stops - sizes, stops))]

    place = start - (stops - sizes)[holder]
    offsets = np.searchsorted(holder, np.arange(len(texts) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (place, length, period)], fields=list(_RUN)))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), listed, pa.array(collapsed, pa.string())],
                                      fields=list(_FOUND))


def _find(texts: pa.Array) -> pa.Array:
    raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    if not raw:
        return pa.array([], _FOUND)
    return pa.concat_arrays([_search(raw[s]) for s in _slices(np.array([len(t) for t in raw]))])


def find_runs(docs: DataFrame, name: str = "found") -> DataFrame:
    """Adds to ``docs`` a column with the word runs of each ``text``.

    It is a struct of ``n_words``, ``runs`` in order of start and period, with starts counted in words from 0,
    and ``collapsed``: the words joined by single spaces, where each run is left with its first period. A null
    or blank text has no words, no runs and an empty ``collapsed``. Rows and other columns stay as they are.
    """
    ship_code(docs.sparkSession)
    return docs.withColumn(name, F.arrow_udf(_find, FOUND)(F.col("text")))


def strongest(runs: Column) -> Column:
    """The run with most repetitions; of equal ones the first, then the one with the shortest period. Null for none."""
    def order(a: Column, b: Column) -> Column:
        more = b.length * a.period - a.length * b.period  # ratios compared without rounding
        return F.coalesce(*[F.when(x != 0, F.signum(x).cast("int")) for x in (more, a.start - b.start)],
                          F.signum(a.period - b.period).cast("int"))
    return F.get(F.array_sort(runs, order), F.lit(0))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text")).select("doc_id", "found.runs", "found.collapsed")
    best = found.withColumn("best", strongest(F.col("runs")))
    line = lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
