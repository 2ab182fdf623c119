"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before has left, and the
folder with the other tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.contextual_pii import mask
from rivulet.llm.corpus import table
from rivulet.llm.jaccard_join import near_duplicates
from rivulet.llm.line_rules import judge
from rivulet.llm.packing import pack
from rivulet.llm.repeated_passages import without_repeats
from rivulet.session import scratch_dir, write_and_free


def with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``docs`` with another text and its length, and only the given columns."""
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out failing lines, and documents that are rejected."""
    return with_text(judge(docs).where("kept"), F.col("clean_text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, and of each repeated row, one stays; so do rows without an id."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").withColumn("_key", F.xxhash64("text"))
    return named.dropDuplicates(["doc_id", "_key"]).select(*docs.columns).unionAll(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out passages of over 50 words, or of 400 bytes, that other documents have too."""
    cut = without_repeats(docs, words=51, whole_characters=True, shard_bytes=2 << 20)
    return with_text(cut, F.col("kept").cast("string"), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts the kind of personal data in its place."""
    return with_text(mask(docs), F.col("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Gives every piece of a document its place in a training sequence."""
    return pack(docs, F.col("text"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to the shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_dir(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        write_and_free(stage(spark, docs, sf_dir), f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
