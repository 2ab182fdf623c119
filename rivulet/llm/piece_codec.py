"""SentencePiece encoding and decoding by byte-pair merging.

The scores of the pieces are the order in which their merges were learned. Encoding
a run of characters joins the adjacent pair whose piece has the best score, again
and again, until no pair makes a piece. Each distinct run needs this only once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import documents, share, tokenizer_file
from rivulet.llm.pieces import SPACE, PieceVocabulary


class PieceCodec:
    """Texts to ids and back. Characters outside the vocabulary become byte pieces.

    Of equal pairs the leftmost is joined first. A literal ``▁`` in a text reads back as a space,
    as the model itself treats the two alike; every other text reads back exactly.
    """

    #: Chunks remembered by one worker.
    REMEMBERED = 600_000

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        order = {s: k for k, s in enumerate(sorted(set(vocabulary.scores.values()), reverse=True))}
        self.ranks = {p: order[s] for p, s in vocabulary.scores.items()}
        self.encoded: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}
        texts = {i: p.replace(SPACE, " ").encode() for p, i in vocabulary.ids.items()}
        texts |= {vocabulary.byte_base + b: bytes([b]) for b in range(256)}
        self.texts = [texts.get(i, b"") for i in range(max(texts) + 1)]

    def merged(self, run: str) -> bytes:
        """The ids of ``run``."""
        ranks, size = self.ranks, len(run)
        heap = [(ranks[p], i, i + 2) for i in range(size - 1) if (p := run[i:i + 2]) in ranks]
        heapq.heapify(heap)
        end = list(range(1, size + 1))  # of the symbol that starts here; 0: joined to an earlier one
        before = list(range(-1, size))
        while heap:
            _, left, stop = heapq.heappop(heap)
            right = end[left]
            if not right or right >= size or end[right] != stop:
                continue  # one of the two has changed since
            end[left], end[right] = stop, 0
            if stop < size:
                before[stop] = left
                if (rank := ranks.get(run[left:end[stop]])) is not None:
                    heapq.heappush(heap, (rank, left, end[stop]))
            if left and (rank := ranks.get(run[before[left]:stop])) is not None:
                heapq.heappush(heap, (rank, before[left], stop))
        ids, known, base = [], self.vocabulary.ids, self.vocabulary.byte_base
        for start, stop in enumerate(end):
            if stop:
                piece = run[start:stop]
                if piece in known:
                    ids.append(known[piece])
                else:
                    ids += [base + b for b in piece.encode("utf-8", "replace")]
        return np.array(ids, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        chunks = [self.vocabulary.chunks(t) for t in texts]
        if len(self.encoded) > self.REMEMBERED:
            self.encoded.clear()
            self.runs.clear()
        missing = {c: self.vocabulary.runs(c) for c in {c for t in chunks for c in t}.difference(self.encoded)}
        for run in {r for runs in missing.values() for r in runs}.difference(self.runs):
            self.runs[run] = self.merged(run)
        self.encoded.update((c, b"".join(map(self.runs.__getitem__, runs))) for c, runs in missing.items())
        return [np.frombuffer(b"".join(map(self.encoded.__getitem__, t)), np.uint32) for t in chunks]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_codecs: dict[str, PieceCodec] = {}


def encode_documents(spark: SparkSession, docs: DataFrame, model_path: str, texts_at_once: int = 500) -> DataFrame:
    """``doc_id``, ``text``, ``ids`` (little-endian 32-bit integers) and ``decoded`` text of each row of ``docs``.

    Null counts as empty, which has no ids.
    """
    shared = share(spark, PieceVocabulary.load(model_path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codecs.get(model_path) or _codecs.setdefault(model_path, PieceCodec(shared.value))
        for batch in batches:
            for k in range(0, len(batch), texts_at_once):
                part = batch.iloc[k:k + texts_at_once]
                ids = codec.encode(part["text"].tolist())
                yield part.assign(ids=[i.astype("<u4").tobytes() for i in ids], decoded=[codec.decode(i) for i in ids])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id long, text string, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids, their CRC-32, and whether the text came back.

    One row per input row; null counts as empty and has no ids.
    """
    coded = encode_documents(spark, documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_ids"),
                        F.crc32("ids").alias("ids_crc32"),
                        (F.col("decoded") == F.translate("text", SPACE, " ")).alias("round_trip"))
