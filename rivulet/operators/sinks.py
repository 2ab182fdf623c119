"""Writing event tables: schema conformance, day-partitioned appends, maintenance.

Tables are Parquet datasets partitioned by ``dt`` (page views also by ``event``). All jobs write files of the
same layout, so streams, backfills, compaction and rebuilds can take turns on one table. Files written by a
stream also hold the column ``batch_id``, which lets a batch that starts again find what its first attempt has
written. It is not among a table's declared columns, and readers do not see it.

Appends never overwrite. Data is only replaced by whole partitions, from a copy in the shared working folder
that is noted beside the table first: a run that was stopped on the way is finished by the next one.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.tables import TableSpec
from rivulet.session import path_exists, scratch_dir, staged

BATCH = "batch_id"


class SchemaMismatch(ValueError):
    """A batch or a written table does not have a table's declared columns."""


def require_columns(name: str, found: list[str], expected: list[str]) -> None:
    """Raise unless a table has exactly the expected columns, in any order."""
    missing = [c for c in expected if c not in found]
    extra = [c for c in found if c not in expected]
    if missing or extra:
        raise SchemaMismatch(f"{name}: missing {missing}, unexpected {extra}")


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a table's declared columns by name, in order, with declared types.

    A missing or extra column is an error; nothing is filled with nulls and
    nothing is bound by position.
    """
    require_columns(spec.name, df.columns, spec.column_names)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def _writer(df: DataFrame, spec: TableSpec, max_records_per_file: int | None = None):
    # Sorting by the partition columns inside each task makes every task
    # write its days one after another: one open file at a time, and one file
    # per task and day instead of a spray of small ones.
    writer = df.sortWithinPartitions(*spec.partition_columns).write.partitionBy(*spec.partition_columns)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    return writer


def _by_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a partition in few tasks, so that a write adds few files to it; large partitions are dealt to more."""
    return df.hint("rebalance", *spec.partition_columns)


def append_by_day(df: DataFrame, spec: TableSpec, path: str, max_records_per_file: int | None = None,
                  skip_empty: bool = True) -> bool:
    """Append rows to the table at ``path`` into their day (and event) partitions.

    Returns False, writing nothing, when there are no rows.
    """
    rows = conform_schema(df, spec)
    if skip_empty and rows.isEmpty():
        return False
    _writer(rows, spec, max_records_per_file).mode("append").parquet(path)
    return True


def append_batch(df: DataFrame, spec: TableSpec, path: str, batch: str, unfinished: bool) -> None:
    """Append the rows of a streaming batch, each once even if the batch runs again.

    With ``unfinished``, an earlier attempt may have written some of the rows; only the others are appended then.
    A batch always holds the same rows, so what it has written is a part of them.
    """
    rows = conform_schema(df, spec)
    if unfinished and path_exists(df.sparkSession, path):
        low, high = rows.agg(F.min("dt"), F.max("dt")).first()
        done = read_stored(df.sparkSession, spec, path).where(F.col("dt").isNull() | F.col("dt").between(low, high))
        rows = rows.exceptAll(_with_events(done.where(F.col(BATCH) == batch), spec).select(*spec.column_names))
    if not rows.isEmpty():
        _writer(_by_partition(rows.withColumn(BATCH, F.lit(batch)), spec), spec).mode("append").parquet(path)


def insert_into_table(df: DataFrame, spec: TableSpec, table: str) -> None:
    """Insert rows into an existing catalog table.

    Values go to the column of their name, whatever the order of the table's columns. A table with a missing or
    an extra column is an error, and nothing is written.
    """
    spark = df.sparkSession
    require_columns(table, spark.table(table).columns, spec.column_names)
    view = f"rows_of_{spec.name}_{uuid.uuid4().hex}"
    _by_partition(conform_schema(df, spec), spec).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _stored_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([*spec.schema.fields, T.StructField(BATCH, T.StringType())])


def read_stored(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """A written table as it is stored, with ``batch_id``, which is null for rows that no stream has written."""
    return spark.read.schema(_stored_schema(spec)).parquet(path)


def _with_events(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """An event code of '' lies in the same folder as a missing one. The event's name tells them apart."""
    if "event" not in spec.partition_columns:
        return rows
    return rows.withColumn("event", F.coalesce("event", "name"))


def read_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read a written table with its declared columns (partition values stay strings)."""
    return _with_events(spark.read.schema(spec.schema).parquet(path), spec).select(*spec.column_names)


def read_physical_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in a table's files, partition columns last and typed as strings."""
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return spark.read.parquet(path).schema
    finally:
        spark.conf.set(key, before)


def check_schema(spark: SparkSession, spec: TableSpec, path: str) -> list[tuple[str, int, str, str]]:
    """(table, position, column, type) of a written table; raises when it differs from the spec."""
    found = [(f.name, f.dataType.simpleString()) for f in read_physical_schema(spark, path).fields if f.name != BATCH]
    expected = [(f.name, f.dataType.simpleString()) for f in spec.schema.fields]
    if found != expected:
        raise SchemaMismatch(f"{spec.name}: found {found}, declared {expected}")
    return [(spec.name, i + 1, name, dtype) for i, (name, dtype) in enumerate(found)]


_REPLACEMENTS = "run string, copy string, done boolean"


def _note(spark: SparkSession, path: str, run: str, copy: str, done: bool) -> None:
    spark.createDataFrame([(run, copy, done)], _REPLACEMENTS).coalesce(1).write.mode("append").parquet(f"{path}.replacements")


def _overwrite_from(spark: SparkSession, spec: TableSpec, path: str, copy: str) -> None:
    rows = spark.read.schema(T.StructType([*_stored_schema(spec), T.StructField("_slot", T.IntegerType())])).parquet(copy)
    (_writer(rows.repartition(*spec.partition_columns, "_slot").drop("_slot"), spec).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def finish_replacements(spark: SparkSession, spec: TableSpec, path: str) -> None:
    """Replace partitions again whose replacement was noted but not completed. Call it before writing to the table."""
    if not path_exists(spark, f"{path}.replacements"):
        return
    runs = spark.read.schema(_REPLACEMENTS).parquet(f"{path}.replacements").groupBy("run", "copy")
    for row in runs.agg(F.max("done").alias("done")).where("not done").collect():
        _overwrite_from(spark, spec, path, row["copy"])
        _note(spark, path, row["run"], row["copy"], True)


def replace_partitions(df: DataFrame, spec: TableSpec, path: str, slot=None) -> None:
    """Overwrite exactly the partitions present in ``df``; other partitions are untouched.

    ``df`` may read the table itself. Rows of a partition with the same ``slot`` go to one file; by default as many
    files are written as tasks have had rows of the partition. Without rows nothing changes.
    """
    spark = df.sparkSession
    finish_replacements(spark, spec, path)
    run, copy = uuid.uuid4().hex, scratch_dir(spark, f"replace-{spec.name}")
    batch = F.col(BATCH) if BATCH in df.columns else F.lit(None).cast("string").alias(BATCH)
    slot = F.spark_partition_id() if slot is None else slot
    rows = df.select(*spec.column_names, batch, slot.cast("int").alias("_slot"))
    _writer(_by_partition(rows, spec), spec).parquet(copy)
    if read_stored(spark, spec, copy).isEmpty():
        return
    _note(spark, path, run, copy, False)
    _overwrite_from(spark, spec, path, copy)
    _note(spark, path, run, copy, True)


def _same_partition(spec: TableSpec):
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in spec.partition_columns])


def delete_rows(spark: SparkSession, spec: TableSpec, path: str, key: str, values: DataFrame) -> DataFrame:
    """Delete the rows whose ``key`` is in the one column of ``values``; only partitions that hold such rows are rewritten.

    Other rows stay as they are, repeated ones and those without a key included. A partition that loses all its
    rows stays as an empty one. Returns ``rows`` before and ``deleted`` rows by the table's partition columns.
    """
    finish_replacements(spark, spec, path)
    gone = values.select(F.col(values.columns[0]).alias("_gone")).distinct()
    stored, places = read_stored(spark, spec, path), spec.partition_columns
    found = stored.select(key, *places).join(gone, F.col(key) == F.col("_gone"), "left")
    counts = staged(found.groupBy(*places).agg(F.count(F.lit(1)).alias("rows"), F.count("_gone").alias("deleted")),
                    "deleted-rows")
    touched = counts.where("deleted > 0 and deleted < rows").select(*[F.col(c).alias(f"_{c}") for c in places])
    left = stored.join(touched, _same_partition(spec), "left_semi").join(gone, F.col(key) == F.col("_gone"), "left_anti")
    replace_partitions(left, spec, path)

    empty = spark.createDataFrame([], T.StructType([f for f in spec.schema.fields if f.name not in places]))
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    for row in counts.where("deleted = rows").collect():  # a row for each partition with nothing but matches
        folder = "/".join(names.getPartitionPathString(c, row[c]) for c in places)
        empty.write.mode("overwrite").parquet(f"{path}/{folder}")
    return counts


def partition_file_stats(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Files and bytes per partition of a table, by its partition columns."""
    files = read_stored(spark, spec, path).select(*spec.partition_columns, "_metadata.file_path", "_metadata.file_size")
    return files.distinct().groupBy(*spec.partition_columns).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def compact_partitions(spark: SparkSession, spec: TableSpec, path: str, target_bytes: int = 128 << 20) -> None:
    """Rewrite every partition of a table into at most ceil(size / target_bytes) files, rows unchanged.

    Partitions that have no more files than that already are left alone. Rows are distributed by partition
    columns plus a file slot.
    """
    finish_replacements(spark, spec, path)
    slots = F.ceil(F.col("bytes") / target_bytes)
    crowded = partition_file_stats(spark, spec, path).where(F.col("files") > slots).select(
        *[F.col(c).alias(f"_{c}") for c in spec.partition_columns], slots.alias("_slots"))
    stored = read_stored(spark, spec, path)
    slot = F.pmod(F.xxhash64(*spec.column_names), F.col("_slots"))
    replace_partitions(stored.join(crowded, _same_partition(spec)), spec, path, slot)
