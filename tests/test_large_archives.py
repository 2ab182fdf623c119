"""Work is dealt evenly and done once, so that it grows no faster than the archive."""

import glob
import os
import time
import uuid

from pyspark.sql import functions as F

from rivulet.operators import sinks
from rivulet.operators.tables import TABLES
from rivulet.plans import backfill, ingest, warehouse
from rivulet.session import write_and_free
from rivulet.sources.archive import MESSAGE_COLUMNS, read_messages, spread
from rivulet.streaming import flows


def one_day(spark, rows=4000, tasks=4):
    """Made-up clicks of one day, held by several tasks."""
    spec = TABLES["clicks"]
    values = {"dt": F.lit("2026-03-09"), "name": F.col("id").cast("string")}
    return spec, spark.range(0, rows, 1, tasks).select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def test_one_topic_of_one_split_is_dealt_to_several_tasks(spark):
    topic = spark.range(0, 20_000, 1, 1).select(
        F.lit(b"k").alias("key"), F.lit(b"v" * 400).alias("value"), F.lit("clicks").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset")).select(*MESSAGE_COLUMNS)
    held = spread(topic.unionAll(topic)).persist()
    try:
        tasks = held.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count("*").alias("rows"), F.count_distinct("offset").alias("offsets")).collect()
    finally:
        held.unpersist()
    assert len(tasks) > 1 and max(t.rows for t in tasks) < 20_000
    assert sum(t.offsets for t in tasks) == 20_000  # copies are together


def test_batches_reach_the_decoder_in_even_parts(spark, scratch, monkeypatch):
    sizes = []

    def count_parts(batch, ranges):
        sizes.extend(r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect())
        return batch.limit(0)

    monkeypatch.setattr(flows, "outside_ranges", count_parts)
    batch = spark.range(0, 8000, 1, 1).select(
        F.lit(None).cast("binary").alias("key"), F.lit(b"v").alias("value"), F.lit("ods_log_clickevent").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"))
    flows.route_writer(TABLES["clicks"], "ods_log_clickevent", scratch)(batch, 0)
    assert len(sizes) > 1 and sum(sizes) == 8000


def test_an_append_adds_one_file_to_a_small_partition(spark, scratch):
    spec, rows = one_day(spark)
    sinks.append_batch(rows, spec, f"{scratch}/clicks", "b", False)
    assert len(glob.glob(f"{scratch}/clicks/dt=*/*.parquet")) == 1
    assert sinks.read_table(spark, spec, f"{scratch}/clicks").count() == 4000


def test_an_insert_adds_one_file_to_a_small_partition(spark, scratch):
    spec, rows = one_day(spark)
    database = f"small_files_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}'")
    warehouse.create_tables(spark, [(spec.topic, "clicks")], database)
    sinks.insert_into_table(rows, spec, f"{database}.clicks")
    assert len(glob.glob(f"{scratch}/clicks/dt=*/*.parquet")) == 1
    assert spark.table(f"{database}.clicks").count() == 4000


def test_appends_before_a_compaction_do_not_grow_with_the_files(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(backfill, "APPENDS", 2)
    read_messages(spark, sf001).where("topic = 'ods_log_pageview'").repartition(5).write.parquet(f"{scratch}/in/messages.parquet")
    found = backfill.compact_day_partitions(spark, f"{scratch}/in", f"{scratch}/out")
    _, appends, _ = flows.written_ranges(spark, f"{scratch}/out/tables/{flows.WRITTEN}/page_views")
    assert appends == 2
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in backfill.table_from_messages(
        read_messages(spark, sf001), "ods_log_pageview", TABLES["page_views"]).groupBy("dt", "event").count().collect()}


def test_an_event_is_parsed_once(spark, sf001, capsys):
    ingest.event_rows(spark, sf001, ["vid", "dt"]).explain("formatted")
    assert capsys.readouterr().out.count("from_json(StructField(name,StringType") == 1


def test_routes_hold_less_than_the_messages_they_decode(spark, sf001, scratch, monkeypatch):
    held = lambda: {info.id(): info.memSize() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()}
    before, sizes = set(held()), []

    def measure(rows, *_):
        rows.count()
        sizes.extend(size for k, size in sorted(held().items()) if k not in before)

    monkeypatch.setattr(sinks, "append_batch", measure)
    flows.route_writer(TABLES["clicks"], "ods_log_clickevent", scratch)(read_messages(spark, sf001), 0)
    messages, rows = sizes
    assert 0 < rows < messages


def test_shuffle_files_go_when_a_write_ends(spark, scratch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = lambda: {f for f in (os.path.basename(str(x)) for x in disk.getAllFiles().toList().mkString("\n").split("\n"))
                    if f.startswith("shuffle_")}
    before = held()
    write_and_free(spark.range(10_000).repartition(3, "id"), f"{scratch}/rows")
    end = time.time() + 20
    while held() - before and time.time() < end:
        time.sleep(0.2)
    assert not held() - before
    assert spark.read.parquet(f"{scratch}/rows").count() == 10_000
