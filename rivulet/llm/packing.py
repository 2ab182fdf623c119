"""Packing documents into training sequences: best fit under conflicts.

No sequence may hold two copies of a text, nor more than a few documents of one
source. Documents are dealt into groups of bounded size and packed longest first.
Open sequences are ordered by the room they have left; the search starts at the
tightest that fits and goes on to its successors until one has no conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import ship_code, table

PACKED = "doc_id long, piece int, first_byte long, n_bytes long, bin_id string, position int"


def best_fit(items: list[tuple], capacity: int, per_source: int) -> list[tuple[int, int]]:
    """Bin and position in it of each item ``(size, source, cluster)``; sizes are at most ``capacity``.

    A bin carries one bitmap of the duplicate clusters in it and ``per_source`` bitmaps of sources:
    a source's bit in the last one says that the bin takes no more of it.
    """
    copies = Counter(cluster for _, _, cluster in items)
    cluster_bit = {c: 1 << k for k, c in enumerate(c for c, n in copies.items() if n > 1)}
    source_bit = {s: 1 << k for k, s in enumerate(dict.fromkeys(source for _, source, _ in items))}
    room: list[tuple[int, int]] = []  # (space left, bin), ascending
    clusters, sources, filled = [], [], []
    placed: list[tuple[int, int]] = [(0, 0)] * len(items)
    for k in sorted(range(len(items)), key=lambda k: (-items[k][0], k)):
        size, source, cluster = items[k]
        c, s = cluster_bit.get(cluster, 0), source_bit[source]
        at = bisect_left(room, (size, -1))
        while at < len(room) and (clusters[room[at][1]] & c or sources[room[at][1]][-1] & s):
            at += 1
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(clusters)
            clusters.append(0)
            sources.append([0] * per_source)
            filled.append(0)
        clusters[b] |= c
        level = next(n for n in range(per_source) if not sources[b][n] & s)
        sources[b][level] |= s
        placed[k] = (b, filled[b])
        filled[b] += 1
        if left > size:
            insort(room, (left - size, b))
    return placed


def pack(docs: DataFrame, text: Column, capacity: int = 16384, per_source: int = 4, group: int = 4096) -> DataFrame:
    """Bins of at most ``capacity`` UTF-8 bytes for ``docs`` (``doc_id``, ``source`` and a text).

    A longer document is cut into pieces of ``capacity`` bytes and a rest; full pieces get a bin of
    their own. Null and empty texts take no room and are placed with position but 0 bytes. Copies are
    texts with the same 64-bit hash; a null source is a source like any other. ``group`` bounds how
    many pieces one search works on. Returns every piece of every row with its bin and position.
    """
    ship_code(docs.sparkSession)
    length = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    narrow = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"),
                         length.alias("length"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("cluster"))
    dealt = narrow.repartition(F.xxhash64("doc_id", "cluster")).sortWithinPartitions("doc_id", "cluster")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, held = TaskContext.get().partitionId(), 0, []

        def packed() -> pd.DataFrame:
            placed = best_fit([(n, source, cluster) for _, _, _, n, source, cluster in held], capacity, per_source)
            return pd.DataFrame([(d, p, first, n, f"{part}-{number}-{b}", at)
                                 for (d, p, first, n, _, _), (b, at) in zip(held, placed)],
                                columns=["doc_id", "piece", "first_byte", "n_bytes", "bin_id", "position"])

        for batch in batches:
            for doc_id, source, length, cluster in batch.itertuples(index=False):
                for piece, first in enumerate(range(0, max(length, 1), capacity)):
                    held.append((doc_id, piece, first, min(capacity, length - first), source, (cluster, piece)))
                    if len(held) == group:
                        yield packed().astype({"doc_id": "Int64"})
                        number, held = number + 1, []
        if held:
            yield packed().astype({"doc_id": "Int64"})

    return dealt.mapInPandas(run, PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with the training sequence and the position that each was given."""
    return pack(table(spark, data_dir, "documents"), F.col("text"))
