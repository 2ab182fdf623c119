"""Token counts by byte-pair merging, without making token ids.

The symbols of a chunk form a linked list. A heap holds the adjacent pairs
that the vocabulary knows, best rank first; merging the best pair again and
again leaves as many tokens as there were symbols, less the merges.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import documents, share, tokenizer_file
from rivulet.llm.pieces import PieceVocabulary


class MergeCounter(dict):
    """Maps a chunk to its number of tokens; chunks seen before are looked up.

    Letters and other characters are counted apart where no piece joins them,
    so that a word costs one merge run whatever punctuation follows it.
    """

    #: Chunks remembered by one worker, which bounds its memory.
    REMEMBERED = 600_000

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        order = {s: k for k, s in enumerate(sorted(set(vocabulary.scores.values()), reverse=True))}
        self.ranks = {p: order[s] for p, s in vocabulary.scores.items()}
        self.vocabulary = vocabulary
        self.runs: dict[str, int] = {}

    def __missing__(self, chunk: str) -> int:
        if len(self) >= self.REMEMBERED:
            self.clear()
        count = self[chunk] = sum(map(self.of_run, self.vocabulary.runs(chunk)))
        return count

    def of_run(self, run: str) -> int:
        count = self.runs.get(run)
        if count is None:
            if len(self.runs) >= self.REMEMBERED:
                self.runs.clear()
            count = self.runs[run] = self.merged(run)
        return count

    def merged(self, run: str) -> int:
        """Tokens left when no adjacent pair of ``run`` can be merged any more."""
        ranks, size = self.ranks, len(run)
        if run in ranks and size < 3:
            return 1
        count = sum(1 if c in ranks else len(c.encode("utf-8", "surrogatepass")) for c in run)
        heap = [(ranks[p], i, i + 2) for i in range(size - 1) if (p := run[i:i + 2]) in ranks]
        heapq.heapify(heap)
        end = list(range(1, size + 1))  # of the symbol that starts here; 0: merged into an earlier one
        before = list(range(-1, size))
        while heap:
            _, left, stop = heapq.heappop(heap)
            right = end[left]
            if not right or right >= size or end[right] != stop:
                continue  # one of the two has changed since
            end[left], end[right] = stop, 0
            count -= 1
            if stop < size:
                before[stop] = left
                if (rank := ranks.get(run[left:end[stop]])) is not None:
                    heapq.heappush(heap, (rank, left, end[stop]))
            if left and (rank := ranks.get(run[before[left]:stop])) is not None:
                heapq.heappush(heap, (rank, before[left], stop))
        return count

    def of_text(self, text: str) -> int:
        return sum(map(self.__getitem__, self.vocabulary.chunks(text)))


_counters: dict[str, MergeCounter] = {}


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Number of tokens of a text column under a SentencePiece BPE model; null counts as empty.

    The model is read on the driver and its vocabulary broadcast, so its size
    alone bounds what is sent. A worker keeps its counter between tasks.
    """
    shared = share(spark, PieceVocabulary.load(model_path))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if model_path not in _counters:
            _counters[model_path] = MergeCounter(shared.value)
        counter = _counters[model_path]
        return pd.Series([counter.of_text(t) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    One row per input row, repeated rows included; null and empty texts have 0 tokens.
    """
    docs = documents(spark, data_dir)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(spark, F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
