"""Token ids of a corpus in compressed files, and reading them back.

Documents are dealt by ranges of ``doc_id``, tokenized in order and packed into
shards. A shard is one row of a Parquet table: the documents in it with their
token counts, a frequency table, and independently decodable blocks (see
``rans``). Shards are ordered by ``part`` and ``shard``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, compress
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm import rans
from rivulet.llm.corpus import documents, share, tokenizer_file
from rivulet.session import scratch_dir

SHARDS = ("part int, shard int, n_tokens long, block_tokens int, doc_ids binary, doc_tokens binary, symbols binary, shares binary, "
          "checkpoints array<binary>, payloads array<binary>, checksums array<long>")


class Numbers(dict):
    """Gives each new key the next number and keeps a list of the keys in that order."""

    def __init__(self):
        super().__init__()
        self.keys_in_order: list[str] = []

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        self.keys_in_order.append(key)
        return number


class WordEncoder:
    """Encodes texts word by word with a lower-casing tokenizer that drops white space; each new word is encoded once.

    A word is a core in lower case and the punctuation after it, each a part with ids of its own.
    Texts with a special token's marker go to the tokenizer whole.
    """

    #: ASCII punctuation but the apostrophe, which can start a contraction.
    PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
    #: Words remembered by one worker, which bounds its memory.
    REMEMBERED = 900_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # The same merges without the steps before them that change nothing in words that are ``settled``.
        as_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        steps = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, as_bytes]}
        self.merger = Tokenizer.from_str(json.dumps(json.loads(definition) | {"normalizer": None, "pre_tokenizer": steps}))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.parts = Numbers(), Numbers()
        self.cores, self.tails = np.empty(0, np.int64), np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)  # ids of all parts, and where each part's ids start and how many they are
        self.first, self.size = np.empty(0, np.int64), np.empty(0, np.int64)

    def cut(self, word: str) -> tuple[str, str]:
        """Core in small letters, and punctuation of a word. A word with anything but plain letters in it stays whole.

        The tokenizer composes letters and marks, and takes marks and the punctuation after them together. The small
        form of a capital sigma depends on what is beside it.
        """
        core = word.rstrip(self.PUNCTUATION)
        small = core.lower()
        simple = core.isascii() or (small.isalpha() and "Σ" not in core and normalize("NFC", small) == small)
        return (small, word[len(core):]) if core and core[-1] != "'" and simple else (word, "")

    @staticmethod
    def settled(part: str) -> bool:
        """Whether a part is composed small letters of Latin, Greek or Cyrillic, which normalizing leaves as they are."""
        return part.isalpha() and (part.islower() if part.isascii() else
                                   max(part) < "\u0500" and part.lower() == part and normalize("NFC", part) == part)

    def ids(self, texts: list[str], tokenizer=None) -> list[np.ndarray]:
        tokenizer = tokenizer or self.tokenizer
        encode = getattr(tokenizer, "encode_batch_fast", tokenizer.encode_batch)
        return [np.array(e.ids, np.uint32) for e in encode(texts, add_special_tokens=False)]

    def learn(self) -> None:
        """Encodes the words that are new. Those of letters only go as one text, cut again after each word's last id."""
        new = self.words.keys_in_order[len(self.cores):]
        simple = np.fromiter(map(str.isalpha, new), bool, len(new)) & np.fromiter(map(str.isascii, new), bool, len(new))
        cores, tails = np.empty(len(new), np.int64), np.full(len(new), self.parts[""])
        small = " ".join(compress(new, simple)).lower().split(" ") if simple.any() else []
        cores[simple] = np.fromiter(map(self.parts.__getitem__, small), np.int64, len(small))
        both = map(self.parts.__getitem__, chain.from_iterable(map(self.cut, compress(new, ~simple))))
        cores[~simple], tails[~simple] = np.fromiter(both, np.int64, 2 * (len(new) - len(small))).reshape(-1, 2).T
        self.cores, self.tails = np.append(self.cores, cores), np.append(self.tails, tails)
        parts = self.parts.keys_in_order[len(self.first):]
        letters, settled = (np.fromiter(map(test, parts), bool, len(parts)) for test in (str.isalpha, self.settled))
        size, order, pools, rest = np.empty(len(parts), np.int64), [], [], ~letters
        for chosen, tokenizer in ((settled, self.merger), (letters & ~settled, self.tokenizer)):
            joined = self.ids([" ".join(compress(parts, chosen))], tokenizer)[0]
            ends = np.flatnonzero(self.ends_word[joined]) + 1
            if len(ends) == chosen.sum():
                size[chosen] = np.diff(ends, prepend=0)
                order.append(np.flatnonzero(chosen))
                pools.append(joined)
            else:
                rest |= chosen
        others = self.ids(list(compress(parts, rest)))
        size[rest] = [len(o) for o in others]
        order = np.concatenate([*order, np.flatnonzero(rest)])
        first = np.empty(len(parts), np.int64)
        first[order] = len(self.pool) + np.cumsum(size[order]) - size[order]
        self.first, self.size = np.append(self.first, first), np.append(self.size, size)
        self.pool = np.concatenate([self.pool, *pools, *others])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self.words) > self.REMEMBERED:
            self.forget()
        whole = [any(s in t for s in self.special) for t in texts]
        lines = pa.array(["" if w else t for t, w in zip(texts, whole)], pa.large_string())
        split = pc.split_pattern(pc.replace_substring(lines, "\n", " "), " ")
        found = split.flatten().dictionary_encode()  # each word is looked up once for all its places
        different = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.words.__getitem__, different), np.int64, len(different))
        if len(self.words) > len(self.cores):
            self.learn()
        word = numbers[found.indices.to_numpy()]
        part = np.stack([self.cores[word], self.tails[word]], axis=1).ravel()
        first, size = self.first[part], self.size[part]
        ends = np.cumsum(size)
        ids = self.pool[np.arange(size.sum()) + np.repeat(first - ends + size, size)]
        stop = np.append(0, ends)[2 * np.cumsum(pc.list_value_length(split).to_numpy())]
        return [self.ids([t])[0] if w else i for t, w, i in zip(texts, whole, np.split(ids, stop[:-1]))]


#: Characters of the texts that are encoded together, which bounds memory; a longer text goes alone.
STEP = 6 << 20
_encoders: dict[str, WordEncoder] = {}


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2,
                      shard_tokens: int = 1 << 20, lanes: int = 2048, block_tokens: int = 1 << 18) -> None:
    """Writes the ids of ``docs`` (``doc_id``, ``text``) to ``path`` in ascending order of ``doc_id``.

    ``end_id`` ends each document; null texts count as empty, and null ids come first.
    A shard is closed once it holds ``shard_tokens``; documents are never split.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = share(spark, f.read())
    end = np.array([end_id], np.uint32)

    def shard(part: int, number: int, doc_ids: list, coded: list[np.ndarray]) -> dict:
        ids = np.concatenate([x for c in coded for x in (c, end)])
        symbols, shares = rans.frequency_table(ids)
        blocks = [rans.encode_block(ids[k:k + block_tokens], symbols, shares, lanes)
                  for k in range(0, len(ids), block_tokens)]
        return {"part": part, "shard": number, "n_tokens": len(ids), "block_tokens": block_tokens,
                "doc_ids": np.array(doc_ids, "<i8").tobytes(),
                "doc_tokens": np.array([len(c) + 1 for c in coded], "<i8").tobytes(),
                "symbols": symbols.astype("<u4").tobytes(), "shares": shares.astype("<u4").tobytes(),
                "checkpoints": [b[0] for b in blocks], "payloads": [b[1] for b in blocks],
                "checksums": [b[2] for b in blocks]}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoders.get(tokenizer_path) or _encoders.setdefault(tokenizer_path, WordEncoder(definition.value))
        part, number, doc_ids, coded, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for _, some in batch.groupby(batch["text"].str.len().cumsum() // STEP):
                for doc_id, ids in zip(some["doc_id"], encoder.encode(some["text"].tolist())):
                    doc_ids.append(doc_id)
                    coded.append(ids)
                    held += len(ids) + 1
                    if held >= shard_tokens:
                        yield pd.DataFrame([shard(part, number, doc_ids, coded)])
                        number, doc_ids, coded, held = number + 1, [], [], 0
        if coded:
            yield pd.DataFrame([shard(part, number, doc_ids, coded)])

    # Texts under one id are put in order of a hash, so that many of them are dealt to many tasks.
    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                           F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("key"))
               .repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key").drop("key"))
    ordered.mapInPandas(run, SHARDS).write.parquet(path)


#: Stands for a null ``doc_id`` in the files.
NO_ID = -(1 << 63)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decodes the files: ``doc_id``, ``start`` (ids before the document), and ``ids`` as little-endian 32-bit integers."""
    shards = spark.read.schema(SHARDS).parquet(path)
    before = F.sum("n_tokens").over(Window.orderBy("part", "shard")) - F.col("n_tokens")
    starts = shards.select("part", "shard", before.alias("before"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                decoder = rans.BlockDecoder(np.frombuffer(s.symbols, "<u4"), np.frombuffer(s.shares, "<u4"))
                size = s.block_tokens
                ids = np.concatenate([decoder.decode(c, p, min(size, s.n_tokens - k * size), int(x))
                                      for k, (c, p, x) in enumerate(zip(s.checkpoints, s.payloads, s.checksums))])
                ends = np.cumsum(np.frombuffer(s.doc_tokens, "<i8"))
                starts = np.concatenate([[0], ends[:-1]])
                raw = ids.astype("<u4").tobytes()
                yield pd.DataFrame({"doc_id": np.frombuffer(s.doc_ids, "<i8"), "start": s.before + starts,
                                    "ids": [raw[4 * a:4 * b] for a, b in zip(starts, ends)]})

    found = shards.join(starts, ["part", "shard"]).mapInPandas(run, "doc_id long, start long, ids binary")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to files, reads them back and returns where each document's ids lie.

    Per input row: ``start`` counts the ids before the document, ``n_tokens`` its own with the end id,
    and ``ids_crc32`` is over them as little-endian 32-bit integers.
    """
    path = scratch_dir(spark, "token-files")
    write_token_files(spark, documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
