"""Quality scores by votes of the nearest labelled documents in a latent-semantic space.

The terms of a document are its pairs of neighbouring bytes, hashed to a fixed
number of columns, and words said twice in a row. Weighted counts of a bounded
sample of labelled documents give a latent space by singular value decomposition.
Every document is then compared with all labelled vectors, block by block, and the
nearest of them vote on its label with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import documents, share, ship_code, table

#: Columns for byte pairs; after them, columns for repeated words by how common they are in the text.
PAIRS, REPEATS = 2048, 8
_COLUMN = ((np.arange(1 << 16, dtype=np.uint32) * np.uint32(2654435761)) >> np.uint32(21)).astype(np.int64)


def term_counts(text: str) -> np.ndarray:
    """Damped counts of a text's terms."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.int64)
    counts = np.zeros(PAIRS + REPEATS, np.float32)
    if len(raw) > 1:
        counts[:PAIRS] = np.sqrt(np.bincount(_COLUMN[(raw[:-1] << 8) | raw[1:]], minlength=PAIRS) / (len(raw) - 1))
        words = text.split()
        repeated = sum(map(eq, words, words[1:])) / max(len(words) - 1, 1)
        counts[PAIRS:] = np.sqrt(repeated / REPEATS)
    return counts


@dataclass(frozen=True)
class QualityModel:
    """Term weights, the latent axes, and the labelled documents as unit vectors in that space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, counts: np.ndarray, labels: list[int], axes: int = 64, neighbours: int = 15) -> QualityModel:
        """``counts`` has the damped term counts of a labelled document in each row."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = counts * weights
        _, vectors = np.linalg.eigh(weighted.T @ weighted)
        axes = np.ascontiguousarray(vectors[:, ::-1][:, :axes]).astype(np.float32)
        return cls(weights, axes, unit(weighted @ axes), np.array(labels, np.float32), min(neighbours, len(labels)))

    def score(self, texts: list[str]) -> np.ndarray:
        """Share of label 1 in the similarity-weighted votes; 0.5 if nothing is similar at all."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        latent = unit((np.array([term_counts(t) for t in texts]) * self.weights) @ self.axes)
        cosines = latent @ self.vectors.T
        near = np.argpartition(-cosines, self.neighbours - 1, axis=1)[:, :self.neighbours]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(float) ** 4
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), 0.5)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> QualityModel:
    """Fits on at most ``sample`` labelled documents, those with the smallest hashes of their ids.

    ``labels`` has ``doc_id`` and ``quality``; null ones are left out, and of repeated ids the lowest label counts.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    ship_code(docs.sparkSession)

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: term_counts(t).tobytes())

    rows = (docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality")
            .agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
            .select("doc_id", "quality", terms("text").alias("terms")).orderBy("doc_id").collect())
    counts = np.frombuffer(b"".join(r.terms for r in rows), np.float32).reshape(-1, PAIRS + REPEATS)
    return QualityModel.fit(counts, [r.quality for r in rows])


def quality_scores(docs: DataFrame, model: QualityModel, block: int = 256) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id`` and ``score`` from 0 to 1; a null text counts as empty."""
    shared = share(docs.sparkSession, model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        return pd.Series(np.concatenate([shared.value.score(values[k:k + block]) for k in range(0, len(values), block)])
                         if values else np.empty(0))

    return docs.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from ``labels.quality``.

    A quarter of the ids is held out of learning: those whose CRC-32 leaves 2 when divided by 4.
    One row per input row; ``predicted`` is 1 from a score of 0.7 on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, data_dir)
    model = fit_quality_model(docs, table(spark, data_dir, "labels").where(~held_out))
    return quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
