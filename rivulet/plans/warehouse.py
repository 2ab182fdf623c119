"""Loading messages into catalog tables that already exist and already hold rows."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import sinks
from rivulet.operators.tables import TABLES, project
from rivulet.plans.backfill import decoded_once, routes
from rivulet.session import scratch_dir, staged
from rivulet.sources.archive import read_messages, read_table
from rivulet.sources.offsets import PARTITION_KEY
from rivulet.streaming.flows import QUARANTINE, append_bad


def create_tables(spark: SparkSession, topic_tables: list[tuple[str, str]], database: str) -> None:
    """Create the event tables in a database, partitioned as they are declared; existing ones stay as they are."""
    for _, table in topic_tables:
        spec = TABLES[table]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet "
                  f"PARTITIONED BY ({', '.join(spec.partition_columns)})")


def arrived_after(messages: DataFrame, log_ends: DataFrame, before: bool = False) -> DataFrame:
    """Messages at or after the log end of their partition, and all of partitions without one; with ``before``, the others."""
    ends = log_ends.select(*PARTITION_KEY, "end_offset").dropDuplicates(PARTITION_KEY)
    old = F.coalesce(F.col("offset") < F.col("end_offset"), F.lit(False))
    return messages.join(ends, PARTITION_KEY, "left").where(old if before else ~old).select(*messages.columns)


def catalog_day_counts(spark: SparkSession, topic_tables: list[tuple[str, str]], database: str) -> DataFrame:
    """(target_table, dt, rows) of catalog tables."""
    return reduce(DataFrame.unionAll, [spark.table(f"{database}.{table}").groupBy("dt").agg(F.count("*").alias("rows")).select(
        F.lit(table).alias("target_table"), "dt", "rows") for _, table in topic_tables])


def load_into_tables(messages: DataFrame, topic_tables: list[tuple[str, str]], database: str, quarantine: str) -> None:
    """Insert the good messages of each topic into its table, and append the bad ones to the folder ``quarantine``.

    Values go to the column of their name. All tables are compared with their declared columns first: if one has a
    missing or an extra column, that is an error and no table is changed. Without messages nothing is written.
    """
    spark = messages.sparkSession
    for _, table in topic_tables:
        sinks.require_columns(table, spark.table(f"{database}.{table}").columns, TABLES[table].column_names)
    decoded = decoded_once(messages)

    def insert(route: tuple[str, str]) -> None:
        topic, table = route
        rows = project(decoded.where((F.col("topic") == topic) & F.col("reason").isNull()), TABLES[table])
        if not rows.isEmpty():
            sinks.insert_into_table(rows, TABLES[table], f"{database}.{table}")

    with ThreadPoolExecutor(4) as pool:  # the smaller topics share the cluster
        list(pool.map(insert, topic_tables))
    append_bad(decoded.where(F.col("reason").isNotNull()), quarantine, f"load-{uuid.uuid4().hex}", False)


def load_existing_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the messages that arrived after the log ends were read into tables that hold the earlier ones.

    ``database`` holds the tables. Without it a new database is made in the shared working folder, and the earlier
    messages are loaded first. Returns the rows that each (table, day) had before, and how many were added.
    """
    topic_tables, folder = routes(spark, data_dir), scratch_dir(spark, "warehouse")
    messages, ends = read_messages(spark, data_dir), read_table(spark, data_dir, "log_ends")
    if database is None:
        database = f"clickstream_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
        create_tables(spark, topic_tables, database)
        load_into_tables(arrived_after(messages, ends, before=True), topic_tables, database, f"{folder}/{QUARANTINE}")
    before = staged(catalog_day_counts(spark, topic_tables, database), "rows-before")
    load_into_tables(arrived_after(messages, ends), topic_tables, database, f"{folder}/{QUARANTINE}")
    after = catalog_day_counts(spark, topic_tables, database)
    signed = before.withColumn("before", F.col("rows")).withColumn("added", -F.col("rows")).unionByName(
        after.withColumn("before", F.lit(0).cast("long")).withColumn("added", F.col("rows")))
    return signed.groupBy("target_table", "dt").agg(F.sum("before").alias("rows_before"), F.sum("added").alias("rows_added"))
