"""Short codes for vectors: each of 16 parts of a vector is replaced by its nearest codebook entry.

Codebooks are fitted by k-means on whole numbers, so results are exact and do not depend on how rows are
dealt. Assigning follows ball k-means. The parts assigned to an entry form a ball around it. Entries within
twice the ball's radius are its neighbours; no others can win a part of it. Parts nearer to their entry than
half the way to its closest neighbour are the stable core and keep it without a look. The rest lies in rings
between the half distances to one neighbour and the next, and each ring is compared with the neighbours up to
its own only.

Vectors travel in blocks of rows with their codes and the sums of the parts of each entry. After a round,
Spark adds up the sums alone, and the new codebooks, which are small, go to all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import share, table
from rivulet.session import scratch_dir

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Largest size of a whole component; squared distances of vectors with up to 2,048 of them stay exact.
LARGEST = 1 << 25
_BLOCK = "vec_id array<long>, label array<string>, code array<binary>, error array<long>, parts binary, totals binary"


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between each row of ``a`` and each row of ``b``, in whole numbers."""
    return ((a[:, None] - b[None]) ** 2).sum(axis=2)


def nearest_entries(points: np.ndarray, book: np.ndarray, step: int = 4096) -> np.ndarray:
    """The nearest entry of each point; the lower index where two are as near."""
    return np.concatenate([squared_distances(points[k:k + step], book).argmin(axis=1)
                           for k in range(0, len(points), step)] or [np.empty(0, np.int64)])


def reassigned(points: np.ndarray, book: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries of points that had other ``codes`` under an earlier book, and the squared distances to them."""
    between = squared_distances(book, book)
    own = ((points - book[codes]) ** 2).sum(axis=1)
    new, least = codes.copy(), own.copy()
    order = np.argsort(codes, kind="stable")
    cuts = np.searchsorted(codes[order], np.arange(len(book) + 1))
    for entry, (first, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
        if first == stop:
            continue
        ball = order[first:stop]
        # An entry can be as near as the own one only within twice the distance to that: four times, when squared.
        reach = 4 * own[ball]
        half = between[entry].copy()
        half[entry] = np.iinfo(np.int64).max
        neighbours = np.flatnonzero(half <= reach.max())
        neighbours = neighbours[np.argsort(half[neighbours], kind="stable")]
        rings = np.searchsorted(half[neighbours], reach, side="right")
        for ring in np.unique(rings[rings > 0]):
            some = ball[rings == ring]
            near = np.sort(np.append(neighbours[:ring], entry))
            found = squared_distances(points[some], book[near])
            best = found.argmin(axis=1)
            new[some], least[some] = near[best], found[np.arange(len(some)), best]
    return new, least


def _totals(parts: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """For each part and entry the number of parts assigned to it and the sum of each of their components."""
    ones = np.ones(len(parts))
    sums = [[np.bincount(codes[:, p], weights=w, minlength=entries) for w in (ones, *parts[:, p].T)] for p in range(PARTS)]
    return np.array(sums).transpose(0, 2, 1).astype(np.int64)  # far below 2 ** 53, so exact


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` as text, and ``whole``: the vector in whole numbers.

    Vectors that are null, empty or hold null or non-finite components are left out.
    """
    x = F.col(vector)
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    return vectors.where((F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(finite(v), F.lit(False)))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), whole.alias("whole"))


def first_books(vectors: DataFrame, entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as an array of part, entry and component."""
    rows = vectors.orderBy("vec_id", "whole").limit(entries).select("whole").collect()
    widths = {len(r.whole) for r in rows}
    if len(widths) > 1 or any(w % PARTS for w in widths):
        raise ValueError(f"vectors need one length that can be cut into {PARTS} parts, not {sorted(widths)}")
    return np.array([r.whole for r in rows], np.int64).reshape(len(rows), PARTS, max(widths, default=0) // PARTS).transpose(1, 0, 2)


def _first_blocks(batches: Iterator[pd.DataFrame], books: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not len(batch):
            continue
        if {len(w) for w in batch["whole"]} != {books.shape[0] * books.shape[2]}:
            raise ValueError("vectors differ in length")
        whole = np.stack(batch["whole"].to_list()).astype(np.int64)
        if np.abs(whole).max() > LARGEST:
            raise ValueError(f"components of more than {LARGEST // SCALE} are not supported")
        parts = whole.reshape(len(batch), PARTS, -1)
        codes = np.stack([nearest_entries(parts[:, p], books[p]) for p in range(PARTS)], axis=1)
        yield _block(batch["vec_id"].to_list(), batch["label"].to_list(), parts, codes, None, books)


def _next_blocks(batches: Iterator[pd.DataFrame], books: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in batch.itertuples():
            parts = np.frombuffer(block.parts, "<i4").astype(np.int64).reshape(len(block.vec_id), PARTS, -1)
            codes = np.frombuffer(b"".join(block.code), np.uint8).astype(np.int64).reshape(len(parts), PARTS)
            found = [reassigned(parts[:, p], books[p], codes[:, p]) for p in range(PARTS)]
            codes = np.stack([c for c, _ in found], axis=1)
            yield _block(block.vec_id, block.label, parts, codes, sum(e for _, e in found), books)


def _block(ids, labels, parts: np.ndarray, codes: np.ndarray, error: np.ndarray | None, books: np.ndarray) -> pd.DataFrame:
    raw = codes.astype(np.uint8).tobytes()
    return pd.DataFrame({"vec_id": [ids], "label": [labels], "code": [[raw[k:k + PARTS] for k in range(0, len(raw), PARTS)]],
                         "error": [error], "parts": [parts.astype("<i4").tobytes()],
                         "totals": [_totals(parts, codes, books.shape[1]).astype("<i8").tobytes()]})


def _added(blocks: DataFrame) -> DataFrame:
    """The totals of all blocks: one number for each place in them, added up within tasks first."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for raw in batch["totals"]:
                found = np.frombuffer(raw, "<i8")
                total = found.copy() if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "total": total})

    return blocks.select("totals").mapInPandas(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))


def moved_books(books: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; unused entries stay."""
    totals = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
    for place, total in _added(blocks).collect():  # as many numbers as the codebooks hold
        totals[place] = total
    totals = totals.reshape(*books.shape[:2], -1)
    count = totals[:, :, :1]
    return np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), books)


def encode(vectors: DataFrame, vector: str = "embedding", rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``label`` and the vector), and the codebooks by part, entry and component.

    The rows hold ``vec_id``, ``label``, ``code`` (16 entry numbers, a byte each) and ``error``, the squared
    distance between the vector and its entries. Repeated rows each get a row, vectors that are left out none.
    With fewer vectors than entries the codebooks are as small. Each round's blocks are written to the shared folder.
    """
    spark = vectors.sparkSession
    whole, folder = whole_vectors(vectors, vector), scratch_dir(spark, "vector-codes")
    books = first_books(whole)
    if not books.size:
        return spark.createDataFrame([], "vec_id long, label string, code binary, error long"), books
    shared = share(spark, books)
    blocks = whole.mapInPandas(lambda batches, s=shared: _first_blocks(batches, s.value), _BLOCK)
    for k in range(rounds):
        blocks.write.parquet(f"{folder}/{k}")
        blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/{k}")
        books = moved_books(books, blocks)
        shared = share(spark, books)
        blocks = blocks.mapInPandas(lambda batches, s=shared: _next_blocks(batches, s.value), _BLOCK)

    return blocks.select(F.inline(F.arrays_zip("vec_id", "label", "code", "error"))), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all vectors, the error of each label, and a digest of the codebooks."""
    coded, books = encode(table(spark, data_dir, "embeddings"))
    path = scratch_dir(spark, "coded-vectors")
    coded.write.parquet(path)
    coded = spark.read.parquet(path)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
