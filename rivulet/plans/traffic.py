"""Traffic reports over the web tables and the decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import urls
from rivulet.functions.tags import non_empty
from rivulet.operators.tables import WEB_TOPICS
from rivulet.plans.ingest import event_rows, table_rows, web_rows
from rivulet.sources.archive import read_table

HOUR_MS = 3_600_000
# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999, the timestamp range.
MIN_TS_MS, MAX_TS_MS = -62_135_596_800_000, 253_402_300_799_999


def _visitor(c: str = "vid"):
    """Value counted as a visitor/user: neither null nor ''."""
    return F.when(non_empty(F.col(c)), F.col(c))


def daily_page_views_by_site_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct visitors per day, event code, site and language."""
    rows = table_rows(spark, data_dir, "page_views", ["dt", "event", "site", "lang", "vid"])
    return rows.groupBy("dt", "event", "site", "lang").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("vid").alias("visitors"),
    )


def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, visitors and logged-in users per day and site across the six web tables."""
    rows = web_rows(spark, data_dir, ["dt", "site", "vid", "usrid"])
    return rows.groupBy("dt", "site").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(_visitor("vid")).alias("visitors"),
        F.count_distinct(_visitor("usrid")).alias("users"),
    )


def hour_start(epoch_ms) -> F.Column:
    """Start of the UTC hour holding an epoch-millisecond instant, as a timestamp."""
    start = epoch_ms - F.pmod(epoch_ms, F.lit(HOUR_MS))
    return F.when(epoch_ms.between(MIN_TS_MS, MAX_TS_MS), F.timestamp_millis(start))


def hourly_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good messages and distinct visitors per topic and collector hour."""
    rows = event_rows(spark, data_dir, ["header_ts", "vid"])
    return rows.groupBy("topic", hour_start(F.col("header_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("vid").alias("visitors"),
    )


def country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and visitors per day and country (null country is its own group)."""
    rows = table_rows(spark, data_dir, "page_views", ["dt", "cou", "vid"])
    return rows.groupBy("dt", "cou").agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("vid").alias("visitors")
    )


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and visitors per day and referring host."""
    rows = table_rows(spark, data_dir, "page_views", ["dt", "refurl", "vid"])
    return rows.groupBy("dt", urls.url_host("refurl").alias("host")).agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("vid").alias("visitors")
    )


def browser_os_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation events and visitors per day, browser and operating system."""
    rows = table_rows(spark, data_dir, "recommendations", ["dt", "browser", "operation_system", "vid"])
    return rows.groupBy("dt", "browser", "operation_system").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("vid").alias("visitors")
    )


def recommendation_algo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation events and visitors per day, algorithm and placement."""
    rows = table_rows(spark, data_dir, "recommendations", ["dt", "algo", "imploc", "vid"])
    return rows.groupBy("dt", "algo", "imploc").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("vid").alias("visitors")
    )


def _visitor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (vid, dt) pairs of web visitors, with each visitor's first day.

    Collapsing to one row per visitor-day before the window keeps even a
    visitor with a third of all events down to one row per active day.
    """
    rows = web_rows(spark, data_dir, ["dt", "vid"]).where(non_empty(F.col("vid")))
    days = rows.select("vid", "dt").distinct()
    return days.withColumn("first_dt", F.min("dt").over(Window.partitionBy("vid")))


def new_vs_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's web visitors split into first-time and returning ones."""
    days = _visitor_days(spark, data_dir)
    return days.groupBy("dt").agg(
        F.count(F.when(F.col("first_dt") == F.col("dt"), F.lit(1))).alias("new_visitors"),
        F.count(F.when(F.col("first_dt") < F.col("dt"), F.lit(1))).alias("returning_visitors"),
    )


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of each first-visit-day cohort active n days later."""
    days = _visitor_days(spark, data_dir)
    day_n = F.datediff(F.col("dt").cast("date"), F.col("first_dt").cast("date"))
    return days.groupBy(F.col("first_dt").alias("cohort_dt"), day_n.cast("int").alias("day_n")).agg(
        F.count(F.lit(1)).alias("visitors")
    )


def bot_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's good events split into reviewed bots, reviewed humans and unreviewed.

    Events are pre-aggregated to (dt, vid) before meeting the labels, so a
    visitor with a huge share of traffic is one row in the join.
    """
    per_visitor = event_rows(spark, data_dir, ["dt", "vid"]).groupBy("dt", "vid").agg(
        F.count(F.lit(1)).alias("n")
    )
    labels = read_table(spark, data_dir, "visitor_labels").select("vid", "is_bot")
    joined = per_visitor.join(labels, "vid", "left")
    return joined.groupBy("dt").agg(
        F.coalesce(F.sum(F.when(F.col("is_bot") == F.lit(True), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("bot_events"),
        F.coalesce(F.sum(F.when(F.col("is_bot") == F.lit(False), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("human_events"),
        F.coalesce(F.sum(F.when(F.col("is_bot").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("unlabeled_events"),
    )


def url_site_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct page URL of the web topics, classified by the ordered host rules."""
    rows = event_rows(spark, data_dir, ["u"], topics=WEB_TOPICS)
    counted = rows.groupBy(F.col("u").alias("url")).agg(F.count(F.lit(1)).alias("events"))
    return counted.select(
        "url", urls.site_from_url("url").alias("site"), urls.lang_from_url("url").alias("lang"), "events"
    )

