"""App telemetry reports over the app_devices, app_events and app_events_ios tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.tags import non_empty
from rivulet.functions.text import digits_only
from rivulet.plans.ingest import event_rows, table_rows


def _nonblank(c: str):
    return F.when(F.col(c) != "", F.col(c))


def app_device_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device reports and distinct devices per day, platform, OS and app version."""
    rows = table_rows(spark, data_dir, "app_devices", ["dt", "platform", "os", "appver", "guid"])
    return rows.groupBy("dt", "platform", "os", "appver").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct(_nonblank("guid")).alias("devices")
    )


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per day and app version, and their share of the day's reporting devices."""
    rows = table_rows(spark, data_dir, "app_devices", ["dt", "appver", "guid"]).where(
        (F.col("guid") != "") & (F.col("appver") != "")
    )
    per_version = rows.groupBy("dt", "appver").agg(F.count_distinct("guid").alias("devices"))
    per_day = rows.groupBy("dt").agg(F.count_distinct("guid").alias("day_devices"))
    return per_version.join(per_day, "dt").select(
        "dt", "appver", "devices", (F.col("devices") / F.col("day_devices")).alias("share")
    )


def app_network_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device reports and devices per day, network type and carrier."""
    rows = table_rows(spark, data_dir, "app_devices", ["dt", "nettype", "isp", "guid"])
    return rows.groupBy("dt", "nettype", "isp").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct(_nonblank("guid")).alias("devices")
    )


def push_campaign_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """App opens attributed to each push message, with devices and active days."""
    rows = table_rows(spark, data_dir, "app_events", ["pushid", "guid", "dt"]).where(F.col("pushid") != "")
    return rows.groupBy("pushid").agg(
        F.count(F.lit(1)).alias("opens"),
        F.count_distinct(_nonblank("guid")).alias("devices"),
        F.count_distinct("dt").alias("days"),
    )


def _both_platforms(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    android = table_rows(spark, data_dir, "app_events", columns).withColumn("platform", F.lit("android"))
    ios = table_rows(spark, data_dir, "app_events_ios", columns).withColumn("platform", F.lit("ios"))
    return android.unionByName(ios)


def coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon-bearing app events per day, platform and coupon."""
    rows = _both_platforms(spark, data_dir, ["dt", "coupon"]).where(F.col("coupon") != "")
    return rows.groupBy("dt", "platform", "coupon").agg(F.count(F.lit(1)).alias("events"))


def app_platform_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily app event volume of the Android and iOS streams."""
    rows = _both_platforms(spark, data_dir, ["dt", "pushid", "itemcode"])
    return rows.groupBy("dt", "platform").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("pushid") != "", F.lit(1))).alias("push_events"),
        F.count(F.when(F.col("itemcode") != "", F.lit(1))).alias("item_events"),
    )


def app_screen_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and average reported dwell time per app screen."""
    rows = table_rows(spark, data_dir, "app_events", ["pageid", "duration"]).where(F.col("pageid") != "")
    ms = digits_only("duration")
    agg = rows.groupBy("pageid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(ms).alias("timed"),
        F.sum(ms).alias("duration_ms"),
    )
    return agg.withColumn("avg_duration_ms", F.col("duration_ms") / F.when(F.col("timed") > 0, F.col("timed")))


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Android app sessions: events, devices, time span and total page dwell time."""
    tags = F.col("tags")
    rows = event_rows(
        spark, data_dir,
        [tags["sessionid"].alias("sessionid"), tags["guid"].alias("guid"), tags["pagedur"].alias("pagedur"),
         "header_ts"],
        topics=["ods_log_app_events"],
    ).where(non_empty(F.col("sessionid")))
    return rows.groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(non_empty(F.col("guid")), F.col("guid"))).alias("devices"),
        F.min("header_ts").alias("start_ts"),
        F.max("header_ts").alias("end_ts"),
        F.sum(digits_only("pagedur")).alias("pagedur_ms"),
    )
