"""Search reports over the searches (and clicks) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.tags import non_empty
from rivulet.functions.text import normalize_keyword
from rivulet.operators.tables import SEARCHES
from rivulet.plans.ingest import table_rows

FACETS = [c for c in SEARCHES.column_names if c.startswith("ft_")]


def _keyword_rows(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Searches with a normalised, non-empty ``keyword`` plus ``columns``."""
    rows = table_rows(spark, data_dir, "searches", ["schkw", *columns])
    rows = rows.select(normalize_keyword("schkw").alias("keyword"), *columns)
    return rows.where(F.col("keyword") != "")


def top_n_per_group(df: DataFrame, group: str, order: list, n: int) -> DataFrame:
    """The first ``n`` rows per group by ``order``, with a 1-based ``rank``.

    ``row_number() <= n`` lets Spark apply a per-partition group limit before
    the shuffle, so only ``n`` candidates per group and partition move.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_search_keywords(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Each day's ``n`` most searched normalised keywords (ties by keyword)."""
    rows = _keyword_rows(spark, data_dir, ["dt", "vid"])
    counted = rows.groupBy("dt", "keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("vid").alias("visitors")
    )
    top = top_n_per_group(counted, "dt", [F.desc("searches"), F.asc("keyword")], n)
    return top.select("dt", F.col("rank").cast("int"), "keyword", "searches", "visitors")


def zero_result_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords whose searches returned nothing, with how often."""
    rows = _keyword_rows(spark, data_dir, ["rsnum"])
    agg = rows.groupBy("keyword").agg(
        F.count(F.when(F.col("rsnum") == "0", F.lit(1))).alias("zero_results"),
        F.count(F.lit(1)).alias("searches"),
    )
    return agg.where(F.col("zero_results") > 0).withColumn(
        "share", F.col("zero_results") / F.col("searches")
    )


def search_ab_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search test arms by volume, visitors, zero results and sessions that went on to click."""
    rows = table_rows(spark, data_dir, "searches", ["abtest", "vid", "rsnum", "sid"])
    arms = rows.groupBy("abtest").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("vid").alias("visitors"),
        F.count(F.when(F.col("rsnum") == "0", F.lit(1))).alias("zero_results"),
    )
    click_sids = table_rows(spark, data_dir, "clicks", ["sid"]).where(non_empty(F.col("sid"))).distinct()
    arm_sids = rows.where(non_empty(F.col("sid"))).select("abtest", "sid").distinct()
    clicked = arm_sids.join(click_sids, "sid", "left_semi").groupBy("abtest").agg(
        F.count(F.lit(1)).alias("click_sessions")
    )
    return arms.join(clicked, "abtest", "left").select(
        "abtest", "searches", "visitors", "zero_results",
        F.coalesce("click_sessions", F.lit(0)).cast("bigint").alias("click_sessions"),
    )


def search_facet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many searches used each filter facet (one pass, then unpivoted)."""
    rows = table_rows(spark, data_dir, "searches", ["dt", *FACETS])
    per_day = rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("searches"),
        *[F.count(F.when(F.col(f) != "", F.lit(1))).alias(f) for f in FACETS],
    )
    return per_day.unpivot(["dt", "searches"], FACETS, "facet", "uses").select(
        "dt", "facet", "searches", F.col("uses").cast("bigint")
    )
