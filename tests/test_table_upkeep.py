"""Tables under several writers: streams, compaction, rebuilds, deletes, inserts and refreshed reports."""

import json

from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F

from rivulet.operators import sinks
from rivulet.operators.tables import TABLES
from rivulet.plans import backfill, daily_report, traffic, warehouse
from rivulet.plans.ingest import load_table, table_rows
from rivulet.sources import offsets
from rivulet.sources.archive import MESSAGE_SCHEMA, read_messages, read_table
from rivulet.streaming import flows
from test_strict_input import envelope


def counted(df):
    return Counter(map(str, df.collect()))


def by_day(df):
    return {(r.target_table, r.dt): r[2] for r in df.collect()}


def test_streams_and_upkeep_take_turns_on_one_table(spark, scratch):
    # Made-up page views, some of them without a name or with an empty one.
    names = ["View", "", None, "a:b", "x=y/z"]
    rows = [(None, envelope(json.dumps({"name": names[k % 5], "id": k, "tags": {"pt": str(k)}}).encode()),
             "ods_log_pageview", k % 2, k // 2) for k in range(90)]
    data_dir, out_dir = f"{scratch}/data", f"{scratch}/out"
    arrive = lambda some: spark.createDataFrame(some, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{data_dir}/messages.parquet")
    path = f"{out_dir}/tables/page_views"

    arrive(rows[:30])
    load_table(spark, data_dir, "page_views", out_dir)
    arrive(rows[20:60])  # an overlapping segment
    load_table(spark, data_dir, "page_views", out_dir)
    backfill.compact_table(spark, path)
    assert {r.files for r in sinks.partition_file_stats(spark, TABLES["page_views"], path).collect()} == {1}
    arrive(rows[60:75])
    load_table(spark, data_dir, "page_views", out_dir)
    backfill.rebuild_day(spark, data_dir, "page_views", "2024-01-01", path)
    arrive(rows[75:])
    got = load_table(spark, data_dir, "page_views", out_dir)
    assert counted(got) == counted(table_rows(spark, data_dir, "page_views")) and got.count() == 90
    assert {r.event for r in got.collect()} == set(names)


def test_replacement_that_was_stopped_is_finished(spark, odd, scratch):
    spec, path = TABLES["searches"], f"{scratch}/searches"
    rows = table_rows(spark, odd, "searches")
    for k in range(2):
        sinks.append_by_day(rows.where(F.pmod(F.hash("vid", "vt"), F.lit(2)) == k), spec, path)
    want, note = counted(rows), sinks._note
    sinks._note = lambda *args: note(*args[:-1], False)  # as if the run had ended before it noted that it was done
    try:
        sinks.compact_partitions(spark, spec, path)
    finally:
        sinks._note = note
    day = rows.groupBy("dt").count().orderBy(F.desc("count")).first().dt
    spark.createDataFrame([], sinks.read_stored(spark, spec, path).drop("dt").schema).write.mode("overwrite").parquet(f"{path}/dt={day}")
    assert counted(sinks.read_table(spark, spec, path)) != want
    sinks.finish_replacements(spark, spec, path)
    assert counted(sinks.read_table(spark, spec, path)) == want


def test_batch_that_was_stopped_writes_the_rest_only(spark, odd, scratch):
    spec = TABLES["clicks"]
    messages = read_messages(spark, odd).where(F.col("topic") == spec.topic)
    rows = table_rows(spark, odd, "clicks")
    part = rows.where(F.xxhash64("vid", "vt") % 3 == 0)
    sinks.append_batch(part, spec, f"{scratch}/clicks", "batch-000000000000", False)
    flows.route_writer(spec, spec.topic, scratch)(messages, 0)
    assert counted(flows.read_stream_table(spark, "clicks", scratch)) == counted(rows) and part.count() > 10


def test_written_ranges_grow_with_gaps_only(spark, scratch):
    offsets_of = lambda numbers: spark.createDataFrame([("t", 0, n) for n in numbers], "topic string, partition int, offset long")
    found = offsets.offset_ranges(offsets_of([*range(5, 300), *range(5, 9), *range(400, 500)]), block=16)
    assert sorted(map(tuple, found.collect())) == [("t", 0, 5, 300), ("t", 0, 400, 500)]
    more = offsets.merged_ranges(found.unionByName(offsets.offset_ranges(offsets_of(range(300, 400)))))
    assert [tuple(r) for r in more.collect()] == [("t", 0, 5, 500)]
    left = offsets.outside_ranges(offsets_of([1, 4, 5, 299, 300, 399, 400, 500]), found)
    assert sorted(r.offset for r in left.collect()) == [1, 4, 300, 399, 500]


def test_new_messages_are_loaded_into_existing_tables(spark, odd, scratch):
    want = by_day(backfill.backfill_archive(spark, odd, scratch))
    rows = warehouse.load_existing_tables(spark, odd).collect()
    assert {(r.target_table, r.dt): r.rows_before + r.rows_added for r in rows} == want
    ends = {(r.topic, r.partition): r.end_offset for r in read_table(spark, odd, "log_ends").collect()}
    early = Counter(e["topic"] for e in brute.good_events(odd) if e["offset"] < ends.get((e["topic"], e["partition"]), -1))
    before = Counter()
    for r in rows:
        before[TABLES[r.target_table].topic] += r.rows_before
    assert before == early and sum(early.values()) < sum(want.values())


def test_insert_binds_columns_by_name(spark, odd, scratch):
    spec, rows = TABLES["app_actions"], table_rows(spark, odd, "app_actions")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS upkeep LOCATION '{scratch}'")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields if f.name != "dt"]
    for name, listed in (("turned", columns[::-1]), ("short", columns[1:]), ("long", [*columns, "more int"])):
        spark.sql(f"CREATE TABLE upkeep.{name} ({', '.join(listed)}, dt string) USING parquet PARTITIONED BY (dt)")
    sinks.insert_into_table(rows, spec, "upkeep.turned")
    assert counted(spark.table("upkeep.turned").select(*spec.column_names)) == counted(rows)
    for name in ("short", "long"):
        with pytest.raises(sinks.SchemaMismatch):
            sinks.insert_into_table(rows, spec, f"upkeep.{name}")
        assert spark.table(f"upkeep.{name}").isEmpty()


def test_rows_of_bots_are_deleted(spark, odd, scratch):
    bots = {r.vid for r in read_table(spark, odd, "visitor_labels").where("is_bot").collect()}
    before, gone = Counter(), Counter()
    tables = {spec.topic: name for name, spec in TABLES.items()}
    for e in brute.good_events(odd):
        table = tables[e["topic"]]
        before[table, e["dt"]] += 1
        gone[table, e["dt"]] += e["vid"] in bots and "vid" in TABLES[table].column_names
    got = {(r.target_table, r.dt): (r.rows_before, r.rows_deleted, r.rows_after)
           for r in backfill.purge_bot_rows(spark, odd, scratch).collect()}
    assert got == {k: (n, gone[k], n - gone[k]) for k, n in before.items()} and sum(gone.values()) > 10
    paths = {t: f"{scratch}/{t}" for t in TABLES}
    again = backfill.purge_visitors(spark, paths, spark.createDataFrame([(b,) for b in bots], "vid string")).collect()
    assert sum(r.rows_deleted for r in again) == 0 and sum(r.rows_after for r in again) == sum(before.values()) - sum(gone.values())


def test_deleting_can_empty_a_partition(spark, scratch):
    spec, path = TABLES["page_views"], f"{scratch}/page_views"
    rows = spark.createDataFrame([("a:b", "v1"), ("a:b", "v1"), (None, "v1"), ("c", "v1"), ("c", "v2"), ("c", None)],
                                 "event string, vid string")
    full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit("2026-03-01" if f.name == "dt" else None).cast(
        f.dataType).alias(f.name) for f in spec.schema.fields])
    sinks.append_by_day(full, spec, path)
    sinks.delete_rows(spark, spec, path, "vid", spark.createDataFrame([("v1",)], "gone string"))
    assert sorted(map(str, sinks.read_table(spark, spec, path).select("event", "vid").collect())) == [
        "Row(event='c', vid='v2')", "Row(event='c', vid=None)"]


def test_refreshed_report_equals_a_full_count(spark, odd, scratch):
    want = {(r.dt, r.site): tuple(r)[2:] for r in traffic.daily_active_visitors(spark, odd).collect()}
    rows = daily_report.refresh_late_days(spark, odd, scratch).collect()
    assert {(r.dt, r.site): tuple(r)[2:5] for r in rows} == want
    ends = {(r.topic, r.partition): r.end_offset for r in read_table(spark, odd, "log_ends").collect()}
    web = {TABLES[t].topic for t in ("recommendations", "page_views", "searches", "product_impressions", "clicks", "subject_impressions")}
    touched = {e["dt"] for e in brute.good_events(odd) if e["topic"] in web
               and e["offset"] >= ends.get((e["topic"], e["partition"]), -1)}
    assert {r.dt for r in rows if r.refreshed} == touched and len(touched) < len({r.dt for r in rows})
    again = daily_report.refresh_late_days(spark, odd, scratch).collect()
    assert {(r.dt, r.site): tuple(r)[2:] for r in again} == {k: (*v, False) for k, v in want.items()}
