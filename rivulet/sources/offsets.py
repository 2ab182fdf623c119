"""Consumer positions: the offset ledger, log bounds and resume points.

The ledger is append-only: every committed batch adds one row per Kafka
partition it read, holding the *exclusive* end offset.  A position is the
largest ``next_offset`` ever committed, so repeated and stale commits do not
move it backwards, and idle partitions keep theirs.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import scratch_dir
from rivulet.sources.archive import MESSAGE_COLUMNS, once_per_position, read_messages, read_table

DEFAULT_GROUP = "clickstream_etl"
PARTITION_KEY = ["topic", "partition"]


def committed_positions(ledger: DataFrame, group_id: str | None = None) -> DataFrame:
    """Largest committed ``next_offset`` per (group_id, topic, partition)."""
    if group_id is not None:
        ledger = ledger.where(F.col("group_id") == group_id)
    return ledger.groupBy("group_id", *PARTITION_KEY).agg(F.max("next_offset").alias("committed"))


def start_offsets(ledger: DataFrame, log_ends: DataFrame, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Where a restarted consumer begins, per partition in ``log_ends``.

    The stored position if there is one, else the log end (the backlog is
    skipped, later arrivals are read).
    """
    stored = committed_positions(ledger, group_id).drop("group_id")
    bounds = log_ends.select(*PARTITION_KEY, "end_offset").dropDuplicates(PARTITION_KEY)
    return bounds.join(stored, PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.coalesce("committed", "end_offset").alias("start_offset")
    )


def read_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after each partition's start; partitions without a start are not read.

    ``starts`` has one row per Kafka partition; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    joined = messages.join(starts, PARTITION_KEY, "inner")
    return joined.where(F.col("offset") >= F.col("start_offset")).select(*MESSAGE_COLUMNS)


def batch_end_offsets(batch: DataFrame, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Ledger rows for a batch: per partition read, the largest offset + 1."""
    return batch.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group_id).alias("group_id"), *PARTITION_KEY, "next_offset"
    )


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of offsets (``start``, exclusive ``stop``) per partition, with those that touch or overlap made one."""
    w = Window.partitionBy(*PARTITION_KEY).orderBy("start", "stop")
    before = F.max("stop").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(before >= F.col("start"), 0).otherwise(1)
    numbered = ranges.withColumn("_apart", apart).withColumn("_range", F.sum("_apart").over(w))
    return numbered.groupBy(*PARTITION_KEY, "_range").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("_range")


def offset_ranges(messages: DataFrame, block: int = 1 << 16) -> DataFrame:
    """The offsets of some messages as ranges without a gap, per partition.

    Offsets are put in order within blocks, so that a busy partition is dealt to many tasks; its pieces, one for
    each block and gap, are merged afterwards.
    """
    offsets = messages.select(*PARTITION_KEY, "offset").distinct().withColumn("_block", F.floor(F.col("offset") / block))
    place = F.row_number().over(Window.partitionBy(*PARTITION_KEY, "_block").orderBy("offset"))
    pieces = offsets.withColumn("_run", F.col("offset") - place).groupBy(*PARTITION_KEY, "_block", "_run").agg(
        F.min("offset").alias("start"), (F.max("offset") + 1).alias("stop"))
    return merged_ranges(pieces.select(*PARTITION_KEY, "start", "stop"))


def outside_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages whose offset is in none of the ranges. While offsets ascend, no range is near and nothing is joined."""
    low, high = messages.agg(F.min("offset"), F.max("offset")).first()
    near = ranges.where((F.col("stop") > low) & (F.col("start") <= high)).select(
        *[F.col(c).alias(f"_{c}") for c in PARTITION_KEY], "start", "stop")
    if low is None or near.isEmpty():
        return messages
    inside = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
              & (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("stop")))
    return messages.join(near, inside, "left_anti")


def starting_offsets_json(starts: DataFrame) -> str:
    """Spark's Kafka ``startingOffsets`` JSON for a start table (one row per partition)."""
    spec: dict = {}
    for row in starts.toLocalIterator():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start_offset"])
    return json.dumps(spec)


def resume_from_offsets(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """What a restarted consumer reads: each partition from its stored position, else its log end."""
    starts = start_offsets(read_table(spark, data_dir, "offset_ledger"), read_table(spark, data_dir, "log_ends"),
                           group_id)
    return once_per_position(read_from(read_messages(spark, data_dir), starts))


def record_offsets(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP,
                   out_dir: str | None = None) -> DataFrame:
    """Write the resumed batch, then append its exclusive end offset per partition to the ledger.

    Both go below ``out_dir`` (default: a new folder under the shared working folder).  Returns the ledger
    rows.  A failed data write raises before the ledger is touched, so the next run reads the batch again.
    """
    out_dir = out_dir or scratch_dir(spark, "resumed")
    resume_from_offsets(spark, data_dir, group_id).write.parquet(f"{out_dir}/messages")
    ends = batch_end_offsets(spark.read.parquet(f"{out_dir}/messages"), group_id)
    ends.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{out_dir}/offset_ledger")
    return spark.read.parquet(f"{out_dir}/offset_ledger").select("group_id", *PARTITION_KEY, "next_offset")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group and partition: how far the committed position trails the log end.

    Every group of the ledger is paired with every partition of the log
    bounds.  The group list is a scalar subquery (consumer groups are a
    handful), exploded per partition row, so no join is needed to pair them.
    """
    ledger = read_table(spark, data_dir, "offset_ledger")
    bounds = read_table(spark, data_dir, "log_ends").select(*PARTITION_KEY, "end_offset").dropDuplicates(
        PARTITION_KEY
    )
    groups = ledger.select(F.array_sort(F.collect_set("group_id"))).scalar()
    pairs = bounds.select(F.explode(groups).alias("group_id"), *PARTITION_KEY, "end_offset")
    committed = committed_positions(ledger)
    joined = pairs.join(committed, ["group_id", *PARTITION_KEY], "left")
    return joined.select(
        "group_id", *PARTITION_KEY, "end_offset", "committed",
        (F.col("end_offset") - F.col("committed")).alias("lag"),
    )
