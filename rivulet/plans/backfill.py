"""Batch rebuilds of the event tables from the message archive, and their upkeep."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import sinks
from rivulet.operators.decode import classify_messages, decode
from rivulet.operators.tables import TABLES, TableSpec, project
from rivulet.plans.ingest import load_table
from rivulet.session import path_exists, scratch_dir, staged
from rivulet.sources.archive import POSITION, once_per_position, read_messages, read_table
from rivulet.streaming.flows import QUARANTINE, append_bad


#: Appends that load a table before it is compacted, at most; with fewer files in the archive, one for each.
APPENDS = 12


def routes(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """(topic, target table) pairs from the routing table (ten fixed rows)."""
    rows = read_table(spark, data_dir, "topic_routes").select("topic", "target_table").collect()
    return [(r["topic"], r["target_table"]) for r in rows]


def table_from_messages(messages: DataFrame, topic: str, spec: TableSpec) -> DataFrame:
    """A topic's good messages as rows of ``spec``, each message position once."""
    events = decode(messages.where(F.col("topic") == topic))
    rows = project(events, spec, keep=POSITION)
    return once_per_position(rows).select(*spec.column_names)


def decoded_once(messages: DataFrame) -> DataFrame:
    """All messages with their event columns and ``reason``, each position once, for plans that use them several times.

    They are decoded in one pass into a staged table with a folder for each topic. To drop repeated positions,
    only the positions are shuffled; the list of those that repeat is short and joined back. Values of good
    messages are not kept.
    """
    spark, path = messages.sparkSession, scratch_dir(messages.sparkSession, "decoded")
    decoded = classify_messages(messages).drop("key").withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    decoded = decoded.withColumn("_row", F.monotonically_increasing_id())
    decoded.write.partitionBy("topic").parquet(path)
    rows = spark.read.schema(decoded.schema).parquet(path)
    repeated = staged(rows.groupBy(*POSITION).agg(F.min("_row").alias("_first"), F.count("*").alias("_copies")).where(
        "_copies > 1").drop("_copies"), "repeated-positions")
    return rows.join(repeated, POSITION, "left").where(F.col("_first").isNull() | (F.col("_row") == F.col("_first"))).drop(
        "_row", "_first")


def write_tables(decoded: DataFrame, topic_tables: list[tuple[str, str]], out_dir: str, batch: str = "batch",
                 unfinished: bool = False) -> dict[str, str]:
    """Append messages of :func:`decoded_once` to the tables of their topics, and bad ones to the quarantine table.

    ``batch`` and ``unfinished`` are those of :func:`rivulet.operators.sinks.append_batch`. Returns table name -> path.
    """
    paths = {table: f"{out_dir}/{table}" for _, table in topic_tables}

    def write(route: tuple[str, str]) -> None:
        topic, table = route
        good = decoded.where((F.col("topic") == topic) & F.col("reason").isNull())
        sinks.append_batch(project(good, TABLES[table]), TABLES[table], paths[table], batch, unfinished)

    with ThreadPoolExecutor(4) as pool:  # the smaller topics share the cluster
        list(pool.map(write, topic_tables))
    bad = decoded.where(F.col("reason").isNotNull())
    append_bad(bad, f"{out_dir}/{QUARANTINE}", batch, unfinished)
    return paths


def write_archive(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write all ten tables and the quarantine table under ``out_dir``; returns table name -> path."""
    return write_tables(decoded_once(read_messages(spark, data_dir)), routes(spark, data_dir), out_dir)


def table_day_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(target_table, dt, rows) of written tables. A table that no row has reached has no folder and no days."""
    parts = [sinks.read_table(spark, TABLES[table], path).groupBy("dt").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("target_table"), "dt", "rows") for table, path in paths.items() if path_exists(spark, path)]
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], "target_table string, dt string, rows long"))


def backfill_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild all ten tables (and the quarantine) from the whole archive in one batch.

    Writes into ``out_dir`` (default: a new folder under the shared working
    folder) and returns the row count of every (table, day) written.
    """
    out_dir = out_dir or scratch_dir(spark, "backfill")
    return table_day_counts(spark, write_archive(spark, data_dir, out_dir))


def reconcile_log_with_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per topic: message positions, rows written to its table, rows quarantined.

    Every position must be written or quarantined exactly once:
    messages = written + quarantined.
    """
    out_dir = out_dir or scratch_dir(spark, "reconcile")
    paths = write_archive(spark, data_dir, out_dir)
    positions = read_messages(spark, data_dir).select(*POSITION).distinct().groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"))
    tables = spark.createDataFrame(routes(spark, data_dir), "topic string, target_table string")
    written = table_day_counts(spark, paths).join(tables, "target_table").groupBy("topic").agg(F.sum("rows").alias("written"))
    quarantined = spark.createDataFrame([], "topic string, quarantined long")
    if path_exists(spark, f"{out_dir}/{QUARANTINE}"):
        quarantined = spark.read.parquet(f"{out_dir}/{QUARANTINE}").groupBy("topic").agg(F.count(F.lit(1)).alias("quarantined"))
    return positions.join(written, "topic", "left").join(quarantined, "topic", "left").select(
        "topic", "messages",
        F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
    )


def check_table_schemas(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Column name, position and type of the ten backfilled tables, failing on any difference."""
    out_dir = out_dir or scratch_dir(spark, "schemas")
    paths = write_archive(spark, data_dir, out_dir)
    rows = []
    for table, path in paths.items():
        if path_exists(spark, path):
            rows.extend(sinks.check_schema(spark, TABLES[table], path))
    return spark.createDataFrame(rows, "table string, position int, column string, type string")


def rebuild_day(spark: SparkSession, data_dir: str, table: str, day: str, table_path: str) -> None:
    """Re-derive one day of one table from the archive and replace only that day's partition(s)."""
    spec = TABLES[table]
    rows = table_from_messages(read_messages(spark, data_dir), spec.topic, spec).where(F.col("dt") == day)
    sinks.replace_partitions(rows, spec, table_path)


def rebuild_day_partition(spark: SparkSession, data_dir: str, table: str = "searches", day: str = "2026-03-09",
                          out_dir: str | None = None) -> DataFrame:
    """Write ``table`` from the archive, rebuild ``day`` in place, and return rows per day afterwards."""
    out_dir = out_dir or scratch_dir(spark, "rebuild")
    spec = TABLES[table]
    path = f"{out_dir}/{table}"
    sinks.append_by_day(table_from_messages(read_messages(spark, data_dir), spec.topic, spec), spec, path)
    rebuild_day(spark, data_dir, table, day, path)
    return sinks.read_table(spark, spec, path).groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))


def compact_day_partitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the page views in many appends, as a stream does, and compact the table; rows per day and event afterwards."""
    out_dir = out_dir or scratch_dir(spark, "compact")
    files = len(read_table(spark, data_dir, "messages").inputFiles())
    load_table(spark, data_dir, "page_views", out_dir, max_files_per_trigger=-(-files // APPENDS) or 1)
    return compact_table(spark, f"{out_dir}/tables/page_views")


def compact_table(spark: SparkSession, table_path: str, table: str = "page_views", target_bytes: int = 128 << 20) -> DataFrame:
    """Compact every partition of a written table in place; return rows per partition afterwards."""
    spec = TABLES[table]
    sinks.compact_partitions(spark, spec, table_path, target_bytes)
    return sinks.read_table(spark, spec, table_path).groupBy(*spec.partition_columns).agg(
        F.count(F.lit(1)).alias("rows"))


def purge_bot_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all tables from the archive, then delete the rows of visitors reviewed as bots.

    Returns the rows before, deleted and left for every (table, day). Tables without a visitor id stay whole.
    """
    out_dir = out_dir or scratch_dir(spark, "purge")
    bots = read_table(spark, data_dir, "visitor_labels").where("is_bot").select("vid")
    paths = {t: p for t, p in write_archive(spark, data_dir, out_dir).items() if path_exists(spark, p)}
    return purge_visitors(spark, paths, bots)


def purge_visitors(spark: SparkSession, paths: dict[str, str], visitors: DataFrame) -> DataFrame:
    """Delete all rows of some visitors from written tables; rows before, deleted and left by table and day."""
    before = staged(table_day_counts(spark, paths), "rows-before")
    deleted = [spark.createDataFrame([], "target_table string, dt string, deleted long")]
    for table, path in paths.items():
        if "vid" in TABLES[table].column_names:
            counts = sinks.delete_rows(spark, TABLES[table], path, "vid", visitors)
            deleted.append(counts.groupBy("dt").agg(F.sum("deleted").alias("deleted")).select(
                F.lit(table).alias("target_table"), "dt", "deleted"))
    columns = lambda df, name: df.select("target_table", "dt", *[
        (F.col(name) if n == name else F.lit(0)).cast("long").alias(n) for n in ("rows", "deleted", "after")])
    after = table_day_counts(spark, paths).withColumnRenamed("rows", "after")
    parts = [columns(before, "rows"), columns(reduce(DataFrame.unionAll, deleted), "deleted"), columns(after, "after")]
    return reduce(DataFrame.unionAll, parts).groupBy("target_table", "dt").agg(
        F.sum("rows").alias("rows_before"), F.sum("deleted").alias("rows_deleted"), F.sum("after").alias("rows_after"))
