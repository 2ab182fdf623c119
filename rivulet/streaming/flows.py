"""The streaming application: ten topic-to-table flows with recovery.

One streaming query per route (topic -> table), each with its own
checkpoint.  Every micro-batch goes through ``foreachBatch``:

1. positions that another batch has written are skipped, so an overlapping
   input cannot write a position twice, in whatever order offsets arrive;
2. good rows are appended to the table's day partitions, marked with the batch;
3. bad messages are appended to the quarantine table, or stop the route;
4. only then the written positions and the ledger rows (exclusive end offset
   per Kafka partition) are recorded.

Only the first batch after a start can be one that was stopped half-way. It
appends the rows that its first attempt has not written.  An empty batch
writes nothing.  Late rows are appended to their own (old) day; nothing is
dropped by a watermark.

Written positions are kept as ranges of offsets without a gap, one set for each
route. Batches write it to two folders in turn, so its size and the number
of folders grow neither with messages nor with batches.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import sinks
from rivulet.operators.decode import classify_messages
from rivulet.operators.tables import TABLES, TableSpec, project
from rivulet.session import path_exists
from rivulet.sources.archive import POSITION, once_per_position, spread, stream_messages
from rivulet.sources.offsets import DEFAULT_GROUP, batch_end_offsets, merged_ranges, offset_ranges, outside_ranges

QUARANTINE = "quarantine"
LEDGER = "offset_ledger"
WRITTEN = "written_ranges"
FAILED = "failed_messages"
POSITION_AND_REASON = "topic string, partition int, offset long, reason string"
_RANGES = "topic string, partition int, start long, stop long, number long, batch_id string"
_BAD = "topic string, partition int, offset long, reason string, value binary, batch_id string"


class RejectedMessage(ValueError):
    """A message cannot be decoded and its route has no quarantine."""


def _batch_tag(spark: SparkSession, batch_id: int) -> str:
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    return f"{query_id}-{batch_id:012d}"


def written_ranges(spark: SparkSession, path: str) -> tuple[DataFrame, int, str | None]:
    """The ranges of offsets that a route has written, the number of batches that wrote them, and the last batch."""
    folders = [f"{path}/{k}" for k in (0, 1) if path_exists(spark, f"{path}/{k}")]
    if not folders:
        return spark.createDataFrame([], _RANGES), 0, None
    ranges = spark.read.schema(_RANGES).parquet(*folders)
    last = ranges.orderBy(F.desc("number")).select("number", "batch_id").first()
    return (ranges.where(F.col("number") == last.number), last.number, last.batch_id) if last else (ranges, 0, None)


def record_ranges(path: str, ranges: DataFrame, number: int, batch: str) -> None:
    """Keep ``ranges`` as the state after batch ``number``. The state before it stays in the other folder."""
    (ranges.withColumn("number", F.lit(number).cast("long")).withColumn("batch_id", F.lit(batch))
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/{number % 2}"))


def append_topic(rows: DataFrame, path: str, topic: str) -> None:
    """Append rows of one topic to a table that is partitioned by topic.

    Routes write to such tables at the same time. Two jobs that append to one folder remove each other's temporary
    files, so each route appends to the folder of its topic.
    """
    rows.drop("topic").write.mode("append").parquet(f"{path}/topic={topic}")


def append_bad(bad: DataFrame, path: str, batch: str, unfinished: bool, topic: str | None = None) -> None:
    """Append rejected messages (position, reason and value) of one or all topics to a quarantine table, each once."""
    if unfinished and path_exists(bad.sparkSession, path):
        done = bad.sparkSession.read.schema(_BAD).parquet(path).where(F.col("batch_id") == batch)
        bad = bad.join(done.select(*POSITION), POSITION, "left_anti")
    if bad.isEmpty():
        return
    bad = bad.select(*POSITION, "reason", "value").withColumn("batch_id", F.lit(batch))
    if topic:
        append_topic(bad, path, topic)
    else:
        bad.write.mode("append").partitionBy("topic").parquet(path)


def _stop_at(bad: DataFrame, path: str, topic: str) -> None:
    """Report the first of some rejected messages in the table of failures and stop; go on if there are none."""
    first = bad.select(*POSITION, "reason").orderBy(*POSITION).limit(1).collect()
    if first:
        append_topic(bad.sparkSession.createDataFrame(first, POSITION_AND_REASON).coalesce(1), path, topic)
        raise RejectedMessage("{topic}, partition {partition}, offset {offset}: {reason}".format(**first[0].asDict()))


def route_writer(spec: TableSpec, topic: str, out_dir: str, group_id: str = DEFAULT_GROUP, zone: str = "UTC",
                 on_error: str = "quarantine", **shop: str):
    """The ``foreachBatch`` function of one route; ``shop`` may name another ``domain`` and ``partner``.

    With ``on_error="fail"`` a rejected message stops the route: its batch writes nothing, and a new start meets
    the message again.
    """
    ranges_path, ledger_path = f"{out_dir}/{WRITTEN}/{spec.name}", f"{out_dir}/{LEDGER}"
    unfinished = True  # until a batch has gone through, it may be the second attempt at one

    def write_new(batch: DataFrame, tag: str) -> None:
        spark = batch.sparkSession
        ranges, number, last = written_ranges(spark, ranges_path)
        if last == tag:
            return  # stopped after its rows were written
        new = outside_ranges(batch, ranges)
        classified = classify_messages(new, zone).withColumn(
            "value", F.when(F.col("reason").isNotNull(), F.col("value")))
        # Only what is written is held: tasks read it several times, and tags and headers are most of an event.
        rows = project(classified, spec, keep=[*POSITION, "reason", "value"], **shop).persist()
        try:
            bad = rows.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "value")
            if on_error == "fail":
                _stop_at(bad, f"{out_dir}/{FAILED}", topic)
            good = rows.where(F.col("reason").isNull()).select(*spec.column_names)
            sinks.append_batch(good, spec, f"{out_dir}/{spec.name}", tag, unfinished)
            append_bad(bad, f"{out_dir}/{QUARANTINE}", tag, unfinished, topic)
            record_ranges(ranges_path, merged_ranges(ranges.select("topic", "partition", "start", "stop").unionByName(
                offset_ranges(new))), number + 1, tag)
        finally:
            rows.unpersist()

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal unfinished
        spark, tag = batch.sparkSession, _batch_tag(batch.sparkSession, batch_id)
        batch = once_per_position(spread(batch.where(F.col("topic") == topic))).persist()
        try:
            if batch.isEmpty():
                return
            write_new(batch, tag)
            ends = batch_end_offsets(batch, group_id).withColumn("committed_at", F.current_timestamp())
            own = f"{ledger_path}/topic={topic}"
            recorded = unfinished and path_exists(spark, own) and not spark.read.schema("batch_id string").parquet(
                own).where(F.col("batch_id") == tag).isEmpty()
            if not recorded:
                append_topic(ends.withColumn("batch_id", F.lit(tag)), ledger_path, topic)
            unfinished = False
        except Exception:
            unfinished = True
            raise
        finally:
            batch.unpersist()

    return write


def start_routes(spark: SparkSession, source: str | DataFrame, routes: list[tuple[str, str]], out_dir: str,
                 checkpoint_root: str, trigger: dict | None = None, group_id: str = DEFAULT_GROUP,
                 max_files_per_trigger: int | None = None, **options):
    """Start one streaming query per (topic, table) route; returns the query handles.

    ``source`` is a folder of message files (or a streaming DataFrame with the
    message columns, e.g. from Kafka).  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: ``availableNow``).  ``options`` go to
    :func:`route_writer`: ``on_error``, and the ``domain``, ``partner`` and time
    ``zone`` of another shop.
    """
    trigger = trigger or {"availableNow": True}
    queries = []
    for topic, table in routes:
        sinks.finish_replacements(spark, TABLES[table], f"{out_dir}/{table}")
        stream = source if isinstance(source, DataFrame) else stream_messages(spark, source, max_files_per_trigger)
        stream = stream.where(F.col("topic") == topic)
        q = (stream.writeStream.foreachBatch(route_writer(TABLES[table], topic, out_dir, group_id, **options))
             .option("checkpointLocation", f"{checkpoint_root}/{table}")
             .queryName(f"route_{table}").trigger(**trigger).start())
        queries.append(q)
    return queries


def ended(queries: list, poll_seconds: float = 0.2) -> Iterator[tuple]:
    """Each query with its error (None if it finished) as soon as it ends, whichever is first.

    A route that fails is reported at once, while the others go on.
    """
    running = list(queries)
    while running:
        for query in [q for q in running if not q.isActive]:
            running.remove(query)
            yield query, query.exception()
        if running:
            time.sleep(poll_seconds)


def finish(queries: list) -> None:
    """Wait for all queries, then raise the first error, if any."""
    errors = [error for _, error in ended(queries) if error]
    if errors:
        raise errors[0]


def read_stream_table(spark: SparkSession, table: str, out_dir: str) -> DataFrame:
    """A table written by the streaming flows, with its declared columns."""
    return sinks.read_table(spark, TABLES[table], f"{out_dir}/{table}")
