"""Product and content exposure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.tags import non_empty
from rivulet.functions.text import leading_number
from rivulet.plans.ingest import table_rows
from rivulet.plans.search import top_n_per_group


def _nonblank(c: str):
    return F.when(F.col(c) != "", F.col(c))


def top_products_by_impressions(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Each day's ``n`` most exposed products (ties by pid)."""
    rows = table_rows(spark, data_dir, "product_impressions", ["dt", "pid", "vid"]).where(F.col("pid") != "")
    counted = rows.groupBy("dt", "pid").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("vid").alias("visitors")
    )
    top = top_n_per_group(counted, "dt", [F.desc("impressions"), F.asc("pid")], n)
    return top.select("dt", F.col("rank").cast("int"), "pid", "impressions", "visitors")


def _rate_by_key(impressions: DataFrame, clicks: DataFrame, key: str) -> DataFrame:
    """Full outer join of per-key exposure and click counts, with the click-through rate.

    Both sides are aggregated first, so the join sees one row per key.
    """
    joined = impressions.join(clicks, key, "full")
    imp = F.coalesce("impressions", F.lit(0)).cast("bigint")
    clk = F.coalesce("clicks", F.lit(0)).cast("bigint")
    return joined.select(
        key, imp.alias("impressions"), clk.alias("clicks"),
        F.when(imp > 0, clk / imp).alias("ctr"),
    )


def product_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: exposures, clicks (by item code) and click-through rate."""
    imp = (table_rows(spark, data_dir, "product_impressions", ["pid"]).where(F.col("pid") != "")
           .groupBy("pid").agg(F.count(F.lit(1)).alias("impressions")))
    clk = (table_rows(spark, data_dir, "clicks", ["item_code"]).where(F.col("item_code") != "")
           .groupBy(F.col("item_code").alias("pid")).agg(F.count(F.lit(1)).alias("clicks")))
    return _rate_by_key(imp, clk, "pid")


def ctr_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list position: exposures, clicks and click-through rate."""
    imp = (table_rows(spark, data_dir, "product_impressions", ["pos"]).where(F.col("pos") != "")
           .groupBy(F.col("pos").alias("position")).agg(F.count(F.lit(1)).alias("impressions")))
    clk = (table_rows(spark, data_dir, "clicks", ["position"]).where(F.col("position") != "")
           .groupBy("position").agg(F.count(F.lit(1)).alias("clicks")))
    return _rate_by_key(imp, clk, "position")


def seller_impression_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's daily exposures, distinct products and share of the day's seller exposures."""
    rows = table_rows(spark, data_dir, "product_impressions", ["dt", "supplierid", "pid"]).where(
        F.col("supplierid") != ""
    )
    agg = rows.groupBy("dt", "supplierid").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct(_nonblank("pid")).alias("products")
    )
    day_total = F.sum("impressions").over(Window.partitionBy("dt"))
    return agg.withColumn("share", F.col("impressions") / day_total)


def price_band(price) -> F.Column:
    value = leading_number(price)
    return (
        F.when(value.isNull(), F.lit("unknown"))
        .when(value < 10, F.lit("<10"))
        .when(value < 50, F.lit("10-50"))
        .when(value < 200, F.lit("50-200"))
        .otherwise(F.lit(">=200"))
    )


def impressions_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product exposures and distinct products per price band."""
    rows = table_rows(spark, data_dir, "product_impressions", ["price", "pid"])
    return rows.groupBy(price_band(F.col("price")).alias("band")).agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct(_nonblank("pid")).alias("products")
    )


def ad_campaign_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery of advertised exposures per campaign and ad group."""
    rows = table_rows(spark, data_dir, "product_impressions", ["campaign_id", "adgroup_id", "vid", "dt"]).where(
        F.col("campaign_id") != ""
    )
    return rows.groupBy("campaign_id", "adgroup_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("vid").alias("visitors"),
        F.count_distinct("dt").alias("days"),
    )


def subject_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per themed-content id: exposures, exposures clicked on the same page view, and rate."""
    expo = table_rows(spark, data_dir, "subject_impressions", ["subjectid", "vid", "pvid"], with_position=True)
    expo = expo.where(non_empty(F.col("pvid")))
    clicked_views = (table_rows(spark, data_dir, "clicks", ["vid", "pvid"])
                     .where(F.col("vid").isNotNull() & F.col("pvid").isNotNull())
                     .distinct().withColumn("clicked", F.lit(1)))
    joined = expo.join(clicked_views, ["vid", "pvid"], "left")
    agg = joined.groupBy("subjectid").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count("clicked").alias("clicked"),
    )
    return agg.withColumn("ctr", F.col("clicked") / F.col("impressions"))
