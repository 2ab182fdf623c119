"""Readers for the message archive and its side tables.

The archive holds Kafka-shaped rows -- ``key binary, value binary,
topic string, partition int, offset bigint`` -- the same columns Spark's
Kafka source produces, so every job downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
POSITION = ["topic", "partition", "offset"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived messages, with Kafka's column names and types.

    Decoding is CPU-bound, so an archive that yields fewer input splits than
    the cluster has cores (a few large row groups) is spread round-robin
    over all cores first.  Large archives already have many more splits than
    cores and are read as they are, with no shuffle.
    """
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, "messages"))
    cores = spark.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        messages = messages.repartition(cores)
    return messages


def spread(messages: DataFrame) -> DataFrame:
    """Messages dealt evenly to tasks by their position.

    An archive is in the order of its topics, so the messages of one topic lie in a few input splits, which grow
    with the archive. Copies of a position meet in one task: dropping them afterwards needs no further shuffle.
    """
    return messages.repartition(*POSITION)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive as a stream: each new Parquet file under ``path`` is new input.

    ``path`` is a folder of message files, or a data folder holding the
    ``messages`` table; a single archive file is streamed from its folder
    with a file-name filter.  With a Kafka cluster, :func:`kafka_stream`
    yields the same columns and can replace this reader unchanged.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    messages = jvm.org.apache.hadoop.fs.Path(table_path(path, "messages"))
    if fs.exists(messages):
        return stream_messages(spark, messages.toString(), max_files_per_trigger)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A live Kafka subscription with the archive's columns.

    Needs the Spark Kafka connector on the classpath.  ``starting_offsets``
    takes Spark's JSON form (``{"topic": {"0": 42}}``, -1 meaning latest) as
    produced by :func:`rivulet.sources.offsets.starting_offsets_json`.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*MESSAGE_COLUMNS)


def once_per_position(df: DataFrame) -> DataFrame:
    """Keep one row per message position (topic, partition, offset).

    Overlapping archive segments repeat whole rows, identical in every column,
    and every derived column is a function of the row.  ``distinct`` therefore
    removes exactly the copies, and unlike ``dropDuplicates`` on a subset it
    runs as a hash aggregate on the row itself with a map-side combine, so
    copies inside one input split never reach the shuffle.  Frames holding
    map columns (which cannot be compared) fall back to ``dropDuplicates``.
    """
    if any(isinstance(f.dataType, T.MapType) for f in df.schema.fields):
        return df.dropDuplicates(POSITION)
    return df.distinct()
