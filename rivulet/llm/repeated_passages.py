"""Removing passages that repeat anywhere in a corpus, found with suffix arrays.

A byte goes if it lies in a string of a given length that also starts elsewhere, in
the same document or another. The length is in bytes, and can be in words as well: then
the same search runs over texts in which a short code stands for each word. Strings of that length are dealt by the smallest hash of
the short strings inside them, so equal ones meet in the same shard:

1. Successive starts with the same smallest hash form a stretch. Only stretches whose
   hash occurs more than once in the corpus can repeat.
2. Equal stretches are repeats as a whole; one of them stands for all.
3. Each shard sorts the suffixes of its stretches and marks the starts whose common
   prefix with a neighbour in the order has the full length.
4. The marks go back to the documents.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import documents, ship_code
from rivulet.llm.shingles import mix
from rivulet.llm.suffixes import suffix_array
from rivulet.session import staged

#: Bytes of a repeated string, of the short strings whose hashes deal them out, and of a word's code.
LENGTH, GRAM, CODE = 400, 32, 3
_GAP = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MARK = np.isin(np.arange(256), list(string.punctuation.encode()))
_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return np.cumprod(np.full(size, _BASE, np.uint64)), np.cumprod(np.full(size, inverse, np.uint64))


def window_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes."""
    if len(raw) < size:
        return np.empty(0, np.uint64)
    part = 1 << max(20, size.bit_length() + 1)  # long texts go in parts, which bounds the memory
    powers, inverses = _powers(part)
    found = []
    for at in range(0, len(raw) - size + 1, part - size + 1):
        some = raw[at:at + part]
        sums = np.append(np.uint64(0), np.cumsum(_RANDOM[some] * powers[:len(some)]))
        found.append(mix((sums[size:] - sums[:-size]) * inverses[:len(some) - size + 1]))
    return found[0] if len(found) == 1 else np.concatenate(found)


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and stops (exclusive)."""
    edges = np.flatnonzero(np.diff(_GAP[raw], prepend=True, append=True))
    return edges[::2], edges[1::2]


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def word_codes(text: str) -> np.ndarray:
    """``CODE`` ASCII characters for each word, from a hash that leaves out punctuation."""
    raw = text_bytes(text)
    start, stop = word_bounds(raw)
    before = np.append(0, np.cumsum(~_MARK[raw]))
    powers, inverses = _powers(1 << max(20, len(raw).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(np.where(_MARK[raw], np.uint64(0), _RANDOM[raw] * powers[before[:-1]])))
    hashes = mix((sums[stop] - sums[start]) * inverses[before[start]])
    return (hashes[:, None] >> np.arange(0, 7 * CODE, 7, dtype=np.uint64) & np.uint64(127)).astype(np.uint8).ravel()


def of_words(raw: bytes, ranges) -> list[tuple[int, int]]:
    """The bytes of the words whose codes lie in the given ranges."""
    if not len(ranges):
        return []
    start, stop = word_bounds(np.frombuffer(raw, np.uint8))
    return [(int(start[-(-a // CODE)]), int(stop[b // CODE - 1])) for a, b in ranges]


def stretches(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, stop (exclusive), smallest hash, and how often that hash occurs, for each stretch of starts."""
    least = grams = window_hashes(raw, GRAM)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    stop = np.append(first[1:], len(least))
    value = least[first]
    known, place = np.unique(value, return_inverse=True)
    low = grams[grams <= known[-1]]
    at = np.searchsorted(known, low)
    times = np.bincount(at[known[at] == low], minlength=len(known))
    return first, stop, value, times[place]


def repeated_ranges(bodies: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Byte ranges of each stretch that lie in repeated strings; a stretch holds all bytes of its starts' strings."""
    text = np.frombuffer(b"".join(bodies), np.uint8)
    sizes = np.array([len(b) for b in bodies])
    begins = np.cumsum(sizes) - sizes
    valid = np.zeros(len(text), bool)
    for a, n in zip(begins, sizes):
        valid[a:a + n - length + 1] = True
    order = suffix_array(text, length)
    order = order[valid[order]]
    keys = window_hashes(text, length)[order]
    common = keys[1:] == keys[:-1]  # the common prefix of neighbours is long enough
    repeated = np.zeros(len(text), bool)
    repeated[order[1:][common]] = repeated[order[:-1][common]] = True
    starts = np.flatnonzero(repeated)
    owner = np.searchsorted(begins, starts, "right") - 1
    new = np.append(True, (starts[1:] > starts[:-1] + length) | (owner[1:] != owner[:-1])) if len(starts) else []
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    out: list[list[tuple[int, int]]] = [[] for _ in bodies]
    for a, b in zip(first, last):
        k = owner[a]
        out[k].append((int(starts[a] - begins[k]), int(starts[b] - begins[k]) + length))
    return out


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same bytes as separate ranges in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def inside(raw: bytes, start: int, stop: int) -> tuple[int, int]:
    """The largest range in the given one that starts and ends between characters."""
    while start < stop and raw[start] & 0xC0 == 0x80:
        start += 1
    while stop > start and stop < len(raw) and raw[stop] & 0xC0 == 0x80:
        stop -= 1
    return start, stop


def repeats(docs: DataFrame, length: int, shards: int, encoded: Callable[[str], np.ndarray] = text_bytes) -> DataFrame:
    """Texts with repeated strings of ``length`` bytes: ``_key``, whether all repeats (``_copied``), and ``_ranges``.

    ``docs`` has ``doc_id``, ``text``, and ``_key``, which tells texts apart. Strings are those of the ``encoded`` text,
    which has ``_size`` bytes. The result is written down, so that the texts shuffled for a search are off the disks
    before they are shuffled again.
    """
    texts = (docs.where(F.col("_size") >= length).groupBy("_key")
             .agg(F.min(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))).alias("_one"), F.count("*").alias("copies")))

    def find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                out = []
                for key, value in batch.iloc[at:at + 200].itertuples(index=False):
                    first, stop, least, times = stretches(encoded(value), length)
                    out.append(pd.DataFrame({"_key": key, "first": first, "stop": stop, "least": least.view(np.int64),
                                             "times": times}))
                yield pd.concat(out)

    found = staged(docs.where(F.col("_size") >= length).select("_key", "text")
                   .mapInPandas(find_stretches, "_key long, first int, stop int, least long, times int"), "stretches")
    again = (found.groupBy("least").agg(F.min("_key").alias("a"), F.max("_key").alias("b"), F.max("times").alias("times"))
             .where("a < b or times > 1").select("least"))
    wanted = (found.join(again, "least").groupBy("_key")
              .agg(F.collect_set(F.struct("first", "stop", "least")).alias("wanted")))

    @F.pandas_udf("binary")
    def recode(texts: pd.Series) -> pd.Series:
        return pd.Series([encoded(t).tobytes() for t in texts], dtype=object)

    whole = F.encode("text", "UTF-8") if encoded is text_bytes else recode("text")
    cut = F.transform("wanted", lambda w: F.struct(
        w.first.alias("first"), w.least.alias("least"), F.substring("_whole", w.first + 1, w.stop - w.first + length - 1).alias("body")))
    one = texts.join(wanted, "_key")
    pieces = (docs.select("_key", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_one"))
              .join(one.select("_key", "_one", "wanted"), ["_key", "_one"])
              .select("_key", "wanted", whole.alias("_whole")).select("_key", F.explode(cut).alias("p")).select("_key", "p.*")
              .withColumn("content", F.xxhash64("body", "least")))
    # equal stretches at different places repeat as a whole
    bodies = pieces.groupBy("content", "least").agg(
        F.first("body").alias("body"),
        ((F.min("_key") < F.max("_key")) | (F.min("first") < F.max("first"))).alias("whole"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        ranges = [[(0, len(b))] if w else r
                  for b, w, r in zip(part["body"], part["whole"], repeated_ranges(part["body"].tolist(), length))]
        return pd.DataFrame({"content": part["content"], "least": part["least"], "ranges": ranges})[[bool(r) for r in ranges]]

    marks = (bodies.groupBy(F.pmod("least", F.lit(shards)).alias("shard"))
             .applyInPandas(search, "content long, least long, ranges array<array<int>>"))
    placed = pieces.select("_key", "first", "content", "least").join(marks, ["content", "least"]).select(
        "_key", F.explode(F.transform("ranges", lambda r: F.array(r[0] + F.col("first"), r[1] + F.col("first")))).alias("r"))
    ranges = placed.groupBy("_key").agg(F.collect_set("r").alias("_ranges"))
    return staged(texts.join(ranges, "_key", "left").where("copies > 1 or _ranges is not null").select(
        "_key", (F.col("copies") > 1).alias("_copied"), "_ranges"), "repeats")


def without_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None, whole_characters: bool = False,
                    shard_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any others) with what repeats and the bytes left of each row.

    What repeats are strings of ``length`` bytes and, if ``words`` is given, also that many words in a row,
    however short; there, punctuation and the white space between words may differ.
    Adds ``removed`` (pairs of start and exclusive stop in UTF-8 bytes, apart and in order) and ``kept``
    (binary), in place of columns of these names. A cut can split a character, unless ``whole_characters`` leaves
    the bytes of such characters in. All rows count, repeated ones too. Null and short texts lose nothing. ``shard_bytes`` is the aimed size of what one search sorts.
    """
    spark = docs.sparkSession
    ship_code(spark)
    text = F.coalesce("text", F.lit(""))
    docs = docs.drop("removed", "kept").withColumn("_key", F.xxhash64(text)).withColumn("_size", F.octet_length(text))
    shards = (docs.agg(F.sum("_size")).first()[0] or 0) // shard_bytes + 1
    lost, none = repeats(docs, length, shards), F.array().cast("array<array<int>>")
    if words:
        @F.pandas_udf("int")
        def code_size(texts: pd.Series) -> pd.Series:
            return pd.Series([CODE * len(word_bounds(text_bytes(t))[0]) for t in texts], dtype="int32")

        coded = docs.withColumn("_size", code_size.asNondeterministic()(text))
        more = repeats(coded, CODE * words, shards, word_codes).select(
            "_key", F.col("_copied").alias("_copied_words"), F.col("_ranges").alias("_words"))
        lost = lost.join(more, "_key", "full").select(
            "_key", F.greatest("_copied", "_copied_words").alias("_copied"), "_ranges", "_words")
    else:
        lost = lost.withColumn("_words", none)

    @F.pandas_udf("removed array<array<int>>, kept binary")
    def remove(texts: pd.Series, ranges: pd.Series, words: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found, named in zip(texts, ranges, words):
            raw, at, kept = value.encode("utf-8", "replace"), 0, []
            found = merged([*map(tuple, found), *of_words(raw, named)])
            if whole_characters:
                found = [inside(raw, a, b) for a, b in found]
            for a, b in found:
                kept.append(raw[at:a])
                at = b
            rows.append((found, b"".join([*kept, raw[at:]])))
        return pd.DataFrame(rows, columns=["removed", "kept"])

    everything = F.array(F.array(F.lit(0), F.col("_size")))
    gone = F.when(F.col("_copied"), everything).otherwise(F.coalesce("_ranges", none))
    joined = docs.join(lost, "_key", "left").withColumn("_result", remove(text, gone, F.coalesce("_words", none)))
    return (joined.withColumn("removed", F.col("_result.removed")).withColumn("kept", F.col("_result.kept"))
            .drop("_key", "_size", "_copied", "_ranges", "_words", "_result"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of 400 bytes that repeat, and a digest of the rest."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
