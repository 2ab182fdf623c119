"""Approximate reports backed by mergeable sketches.

Each sketch is a fixed-size aggregation buffer, so map-side partial
aggregation shrinks any input to one small sketch per group and task before
the shuffle, and sketches of days or partitions merge without rescanning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.tags import non_empty
from rivulet.functions.text import digits_only, normalize_keyword
from rivulet.plans.ingest import table_rows, web_rows

# HyperLogLog with 2^16 registers: relative standard error about 0.4 %.
HLL_LG_K = 16
# Frequent-items sketch capacity; the count error is at most about 3.5 / capacity of the total.
TOP_K_TRACKED = 10_000
# Report keywords whose estimated share reaches this level (between the 0.5 % and 1 % marks).
HEAVY_HITTER_SHARE = 0.0075
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact web events and HyperLogLog-estimated distinct visitors per day and site."""
    rows = web_rows(spark, data_dir, ["dt", "site", "vid"])
    visitor = F.when(non_empty(F.col("vid")), F.col("vid"))
    return rows.groupBy("dt", "site").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg(visitor, HLL_LG_K)).cast("double").alias("visitors_estimate"),
    )


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's heavy-hitter search keywords with approximate counts, from one sketch per day.

    A frequent-items sketch tracks the keywords; every keyword with at least
    1 % of the day's keyword searches is reported and none under 0.5 %.
    """
    rows = table_rows(spark, data_dir, "searches", ["dt", "schkw"])
    rows = rows.select("dt", normalize_keyword("schkw").alias("keyword")).where(F.col("keyword") != "")
    per_day = rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(keyword, {TOP_K_TRACKED}, {TOP_K_TRACKED})").alias("top"),
    )
    items = per_day.select("dt", "total", F.explode("top").alias("item"))
    return items.select(
        "dt", F.col("item.item").alias("keyword"), F.col("item.count").cast("double").alias("searches_estimate"),
        "total",
    ).where(F.col("searches_estimate") >= F.lit(HEAVY_HITTER_SHARE) * F.col("total")).drop("total")


def approx_page_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile page dwell time per page-view event code."""
    rows = table_rows(spark, data_dir, "page_views", ["event", "pagedur"])
    values = rows.select("event", digits_only("pagedur").alias("ms")).where(F.col("ms").isNotNull())
    agg = values.groupBy("event").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "event", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
