"""The daily visitor report as a stored table that new and late messages bring up to date.

Next to the report lies what each refresh has seen of a visitor on a day: a few columns, by day and refresh.
New messages are decoded once and added there. Then the days that they touch are counted anew from that table
alone, so the archive is not read again, and a visitor seen before and after counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.tags import non_empty
from rivulet.functions.urls import resolve_site
from rivulet.operators.decode import decode
from rivulet.operators.tables import WEB_TOPICS
from rivulet.plans.warehouse import arrived_after
from rivulet.session import path_exists, scratch_dir
from rivulet.sources.archive import POSITION, once_per_position, read_messages, read_table
from rivulet.sources.offsets import PARTITION_KEY

_SEEN = "site string, vid string, usrid string, events long, dt string, refresh int"
_REPORT = "site string, events long, visitors long, users long, dt string"
_POSITIONS = "topic string, partition int, next_offset long, refresh int"


def refresh(messages: DataFrame, out_dir: str) -> DataFrame:
    """Count the messages behind the stored positions into the report below ``out_dir``; returns the days touched.

    The positions are stored last. A refresh that was stopped is done again under the same number and replaces
    what it has written, so nothing counts twice.
    """
    spark = messages.sparkSession
    seen_path, positions_path = f"{out_dir}/visitor_days", f"{out_dir}/positions"
    positions = (spark.read.schema(_POSITIONS).parquet(positions_path) if path_exists(spark, positions_path)
                 else spark.createDataFrame([], _POSITIONS))
    number = (positions.agg(F.max("refresh")).first()[0] or 0) + 1
    known = positions.groupBy(*PARTITION_KEY).agg(F.max("next_offset").alias("end_offset"))
    new = arrived_after(messages, known)

    events = once_per_position(decode(new.where(F.col("topic").isin(list(WEB_TOPICS)))).select(
        *POSITION, "dt", "vid", "usrid", resolve_site("tags", "u").alias("site")))
    named = lambda c: F.when(non_empty(F.col(c)), F.col(c)).alias(c)
    added = events.groupBy("dt", "site", named("vid"), named("usrid")).agg(F.count(F.lit(1)).alias("events"))
    overwrite = lambda df, *by: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by)
    overwrite(added.withColumn("refresh", F.lit(number)), "dt", "refresh").parquet(seen_path)

    seen = spark.read.schema(_SEEN).parquet(seen_path)
    touched = seen.where(F.col("refresh") == number).select(F.col("dt").alias("_dt")).distinct()
    report = seen.join(touched, F.col("dt").eqNullSafe(F.col("_dt")), "left_semi").groupBy("dt", "site").agg(
        F.sum("events").alias("events"), F.count_distinct("vid").alias("visitors"), F.count_distinct("usrid").alias("users"))
    overwrite(report, "dt").parquet(f"{out_dir}/report")
    ends = new.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset")).withColumn("refresh", F.lit(number))
    ends.coalesce(1).write.mode("append").parquet(positions_path)
    return touched.withColumnRenamed("_dt", "dt")


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_REPORT).parquet(f"{out_dir}/report").select("dt", "site", "events", "visitors", "users")


def refresh_late_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored report of visitors per day and site up to date; only days with new rows are replaced.

    Without a report below ``out_dir``, it is first made from the messages that came before the log ends were read.
    ``refreshed`` tells whether new messages touched the day.
    """
    out_dir, messages = out_dir or scratch_dir(spark, "daily-report"), read_messages(spark, data_dir)
    if not path_exists(spark, f"{out_dir}/positions"):
        refresh(arrived_after(messages, read_table(spark, data_dir, "log_ends"), before=True), out_dir)
    touched = refresh(messages, out_dir).select(F.col("dt").alias("_dt"), F.lit(True).alias("_refreshed"))
    return read_report(spark, out_dir).join(touched, F.col("dt").eqNullSafe(F.col("_dt")), "left").select(
        "dt", "site", "events", "visitors", "users",
        F.coalesce("_refreshed", F.lit(False)).alias("refreshed"))
