"""Reading the corpus tables that the operators of this package work on."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Code points that separate words: space, tab, newline, vertical tab, form feed, carriage return.
WORD_GAPS = " \\t\\n\\x0B\\f\\r"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and the whole ``text`` of every document."""
    return table(spark, data_dir, "documents").select("doc_id", "text")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words(text):
    """Words of a text column: runs without white space; none for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{WORD_GAPS}]+"))


_shipped: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Sends this library to the executors, once for each application, so that they need not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        name = os.path.join(tempfile.mkdtemp(prefix="rivulet-code-"), "rivulet-code")
        context.addPyFile(shutil.make_archive(name, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(context.applicationId)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcasts a value of bounded size, which may be of a class of this library."""
    ship_code(spark)
    return spark.sparkContext.broadcast(value)
