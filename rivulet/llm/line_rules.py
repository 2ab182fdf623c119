"""Quality rules that clean a document line by line before they judge it.

Lines that fail a rule on punctuation, navigation or boilerplate are taken out.
A document that loses too much of its text that way is rejected, and so is one that
is too short or repeats itself. All of it runs as Spark SQL expressions on one row,
without a shuffle and in time linear in the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import WORD_GAPS, documents, words

#: Phrases of page furniture; a line of at most ``FURNITURE_CHARS`` characters with one of them goes.
FURNITURE = ("accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
             "all rights reserved", "enable javascript", "click here", "subscribe to our", "sign up for", "lorem ipsum")
FURNITURE_CHARS = 300
WINDOW = 8


def line_passes(line: Column) -> Column:
    """Whether a line reads as text.

    It fails with a markup symbol for every 20 characters, a doubled exclamation or question mark
    for every 40, three separators of a menu, or a phrase of page furniture.
    """
    size = F.char_length(line)
    symbols = F.regexp_count(line, F.lit("[#*$%&<>{}\\[\\]]"))
    shouts = F.regexp_count(line, F.lit("[!?]{2,}"))
    menu = F.regexp_count(line, F.lit(" [|>»•·](?= )"))
    furniture = (size <= FURNITURE_CHARS) & line.rlike("(?i)" + "|".join(FURNITURE))
    return ~((symbols * 20 > size) | (shouts * 40 > size) | (menu >= 3) | furniture)


def repeated_words(docs: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: the words of the array column ``words`` that lie in a window of 8 words found twice or more.

    Windows are compared by 64-bit hashes. Only documents in which some window repeats sort their windows.
    """
    keys = docs.withColumn("_windows", F.transform("words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):  # hashes of 2, 4, then 8 words in a row
        rest = F.greatest(F.size("_windows") - step, F.lit(0))
        keys = keys.withColumn("_windows", F.zip_with(
            F.slice("_windows", 1, rest), F.slice("_windows", step + 1, rest), lambda x, y: F.xxhash64(x, y)))
    ordered = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    keys = keys.withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered))
    beside = lambda x, k: F.coalesce(x.w == F.get("_ordered", k).w, F.lit(False))
    repeats = F.filter("_ordered", lambda x, k: beside(x, k + 1) | ((k > 0) & beside(x, k - 1)))
    found = F.sort_array(F.transform(repeats, lambda x: x.i))
    keys = keys.withColumn("_found", found)
    covered = F.aggregate(
        F.transform("_found", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_found", k + 1), i + WINDOW) - i)),
        F.lit(0), lambda total, x: total + x)
    return keys.withColumn(name, F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_windows", "_ordered", "_found")


def judge(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Adds to ``docs`` the measures of each ``text``, ``clean_text`` without failing lines, and the verdict ``kept``.

    ``base_failed``: under 20 words, or over 30 % of them in repeated windows. Otherwise a document is
    kept unless its failing lines hold more than ``most_lost`` of its characters. A null text has no
    words and fails; its ``clean_text`` is null. Columns of the same names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = repeated_words(docs.withColumn("words", words(F.col("text"))).withColumn("lines", F.split(text, "\n")),
                           "n_repeat_words")
    total = lambda strings: F.aggregate(strings, F.lit(0).cast("long"), lambda n, s: n + F.char_length(s))
    found = found.withColumn("_kept_lines", F.filter("lines", line_passes))
    spoken = F.filter("lines", lambda s: s.rlike(f"[^{WORD_GAPS}]"))
    measured = (found
                .withColumn("n_words", F.size("words").cast("long"))
                .withColumn("word_chars", total(F.col("words")))
                .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
                .withColumn("_spoken", spoken)
                .withColumn("n_dup_lines", (F.size("_spoken") - F.size(F.array_distinct("_spoken"))).cast("long"))
                .withColumn("_lost", total(F.col("lines")) - total(F.col("_kept_lines")))
                .withColumn("clean_text", F.when(F.col("text").isNotNull(), F.array_join("_kept_lines", "\n"))))
    # Always true, but not to the optimizer: it would copy the whole verdict into a filter on it, and work it out anew
    # for each of its parts.
    settled = F.monotonically_increasing_id() >= 0
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", settled & ~failed & (F.col("_lost") <= most_lost * F.char_length(text)))
            .drop("words", "lines", "_kept_lines", "_spoken", "_lost"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, one row per input row."""
    return judge(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
