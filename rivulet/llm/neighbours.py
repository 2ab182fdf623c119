"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors get one more component, which turns the largest inner product into the
smallest angle. Centroids are fitted on a bounded sample; all vectors are indexed.
A vector near a boundary goes to several lists. Centroids are found by walking a
neighbour graph held in memory, or by comparing with all where many are wanted. A
query reads the lists whose distance is within a ratio of its nearest. How many that
must be is measured on the sample, so that recall holds as the table grows. Long lists are dealt into blocks, so that one place
with very many vectors is searched by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.corpus import share, table


@dataclass(frozen=True)
class ListIndex:
    """Centroids of the posting lists, unit length, and the graph between them."""

    centroids: np.ndarray
    graph: np.ndarray
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, lists: int, degree: int = 24, rounds: int = 12) -> ListIndex:
        """Spherical k-means on ``sample``; a list that ends up empty restarts at the worst-served vector."""
        points = lift(sample, longest)
        rng = np.random.default_rng(7)
        lists = min(lists, len(points))
        centroids = points[rng.choice(len(points), lists, replace=False)]
        for _ in range(rounds):
            scores = points @ centroids.T
            nearest = scores.argmax(axis=1)
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, points)
            empty = np.flatnonzero(np.bincount(nearest, minlength=lists) == 0)
            sums[empty] = points[np.argsort(scores.max(axis=1))[:len(empty)]]
            centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        near = np.argsort(-(centroids @ centroids.T), axis=1)[:, 1:degree]
        ring = (np.arange(lists)[:, None] + 1) % lists  # keeps the graph connected
        return cls(centroids, np.concatenate([near, ring], axis=1), longest)

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids of each point, best first, and their cosines, by a walk with ``width`` kept."""
        lists, rows = len(self.centroids), np.arange(len(points))[:, None]
        width = min(width, lists)
        if width * self.graph.shape[1] >= lists:  # a walk would see nearly all of them
            scores = points @ self.centroids.T
            best = np.argsort(-scores, axis=1)[:, :width]
            return best, scores[rows, best]
        scores = np.full((len(points), lists), -np.inf, np.float32)
        open_ = np.zeros((len(points), lists), bool)
        entry = np.unique(np.linspace(0, lists - 1, min(lists, 2 * width)).astype(int))
        scores[:, entry] = points @ self.centroids[entry].T
        open_[:, entry] = True
        while True:
            best = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            ahead = np.where(open_[rows, best], scores[rows, best], -np.inf)
            pick = ahead.argmax(axis=1)
            going = np.flatnonzero(np.isfinite(ahead[np.arange(len(points)), pick]))
            if not len(going):
                break
            at = best[going, pick[going]]
            open_[going, at] = False
            near = self.graph[at]
            fresh = ~np.isfinite(scores[going[:, None], near])
            found = np.einsum("nd,nkd->nk", points[going], self.centroids[near])
            r, k = np.nonzero(fresh)
            scores[going[r], near[r, k]] = found[r, k]
            open_[going[r], near[r, k]] = True
        order = np.argsort(-scores[rows, best], axis=1)
        best = best[rows, order]
        return best, scores[rows, best]

    def lists_of(self, vectors: np.ndarray, query: bool, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the lists they go to: those within ``ratio`` times the nearest one's distance."""
        points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) if query else None
        points = np.concatenate([points, np.zeros((len(points), 1))], axis=1) if query else lift(vectors, self.longest)
        best, cosines = self.search(points.astype(np.float32), max(most, 16))
        distance = np.sqrt(np.maximum(2 - 2 * cosines[:, :most], 0))
        row, k = np.nonzero(distance <= ratio * distance[:, :1] + 1e-6)
        return row, best[row, k]

    def reach(self, queries: np.ndarray, close: np.ndarray, replicas: int, boundary: float,
              recall: float) -> tuple[int, float]:
        """How many lists, and within what ratio, find the share ``recall`` of each query's ``close`` vectors."""
        cosines = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.centroids[:, :-1].T
        place = np.argsort(np.argsort(-cosines, axis=1), axis=1)
        distance = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        ratios = distance / np.maximum(distance.min(axis=1, keepdims=True), 1e-6)
        row, found = self.lists_of(close.reshape(-1, close.shape[2]), False, replicas, boundary)
        first, query = np.flatnonzero(np.diff(row, prepend=-1)), row // close.shape[1]
        needed = [np.minimum.reduceat(x[query, found], first) for x in (place, ratios)]
        most, farthest = (np.quantile(x, recall, method="higher") for x in needed)
        return int(most) + 1, float(farthest)


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose angle to a query orders them as their inner product with it does."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1, keepdims=True), 0))
    return np.concatenate([scaled, rest], axis=1).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is neither null nor zero and has only finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where("vec_id is not null and embedding is not null and size(embedding) > 0").where(
        ~bad & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = 20000, list_size: int = 400,
            replicas: int = 4, boundary: float = 1.12, probes: int = 48, ratio: float = 1.6,
            block: int = 20000, recall: float = 0.98) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own row excepted.

    Both tables have ``vec_id`` and ``embedding`` (of one length) and leave out unusable rows.
    Ties go to the smaller ``vec_id``; an id that repeats counts once, with its best score.
    ``sample`` bounds the vectors that centroids are fitted on (those with the smallest hashes of
    their ids); every vector is indexed. There is a list for each ``list_size`` vectors, 2,048 at most.
    A query reads up to ``probes`` lists within ``ratio``, or as many more as find the share ``recall`` of
    the neighbours of some queries in the sample.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    rows, longest = vectors.agg(F.count("*"), F.sqrt(F.max(square))).first()
    if not rows:
        return spark.createDataFrame([], result)
    fitted = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "embedding").toPandas()
    known = np.stack(fitted["embedding"].to_list()).astype(np.float64)
    index = ListIndex.fit(known, longest, min(2048, max(1, round(rows / list_size))))
    asking = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(500).select("vec_id", "embedding").toPandas()
    if len(asking):
        asked = np.stack(asking["embedding"].to_list()).astype(np.float64)
        scores = asked @ known.T
        scores[asking["vec_id"].to_numpy()[:, None] == fitted["vec_id"].to_numpy()] = -np.inf
        # as close as the k nearest of the whole table
        close = np.argsort(-scores, axis=1)[:, :max(1, round(k * len(known) / rows))]
        most, farthest = index.reach(asked, known[close], replicas, boundary, recall)
        probes, ratio = max(probes, most), max(ratio, farthest)
    shared = share(spark, index)

    def assign(query: bool, most: int, within: float):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    part = batch.iloc[at:at + 1000]
                    matrix = np.stack(part["embedding"].to_list()).astype(np.float64)
                    row, found = shared.value.lists_of(matrix, query, most, within)
                    yield part.iloc[row].assign(list=found.astype(np.int32))
        return run

    columns = "vec_id long, embedding array<float>, list int"
    narrow = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    postings = narrow(vectors).mapInPandas(assign(False, replicas, boundary), columns)
    sizes = postings.groupBy("list").count()
    dealt = (postings.join(F.broadcast(sizes), "list")
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / block)).cast("int"))
             .drop("count"))
    asked = (narrow(queries).mapInPandas(assign(True, probes, ratio), columns)
             .join(F.broadcast(sizes), "list")
             .withColumn("block", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("count") / block) - 1).cast("int"))))
             .drop("count"))

    def search(asking: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(listed):
            listed = listed.sort_values("vec_id", kind="stable").drop_duplicates(["vec_id"])
            ids = listed["vec_id"].to_numpy()
            matrix = np.stack(listed["embedding"].to_list()).astype(np.float64)
            for at in range(0, len(asking), 256):
                part = asking.iloc[at:at + 256]
                scores = np.stack(part["embedding"].to_list()).astype(np.float64) @ matrix.T
                asks = part["vec_id"].to_numpy()
                scores[asks[:, None] == ids] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
                q, v = np.nonzero((scores >= least) & np.isfinite(scores))
                order = np.lexsort((ids[v], -scores[q, v], q))
                q, v = q[order], v[order]
                top = np.arange(len(q)) - np.searchsorted(q, q) < k
                q, v = q[top], v[top]
                out.append(pd.DataFrame({"query_id": asks[q], "vec_id": ids[v], "score": scores[q, v]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (asked.groupBy("list", "block").cogroup(dealt.groupBy("list", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector (ids divisible by 20) among all others."""
    vectors = usable(table(spark, data_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
