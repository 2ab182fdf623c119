"""Data-quality jobs over the archive: coverage, drift, lateness, clocks, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import urls
from rivulet.operators.decode import REASONS, classify_messages, utc_day
from rivulet.operators.tables import TABLES
from rivulet.plans.backfill import routes
from rivulet.plans.ingest import event_rows, table_rows
from rivulet.sources.archive import MESSAGE_COLUMNS, POSITION, read_messages, read_table

LATE_MS = 3_600_000
# Offsets per block in the two-level running maximum of late_arrivals.
OFFSET_BLOCK = 1_000_000


def _topic_case(values: dict) -> F.Column:
    """A per-topic literal: CASE topic WHEN t THEN values[t] END."""
    expr = None
    for topic, value in values.items():
        expr = (F.when if expr is None else expr.when)(F.col("topic") == topic, value)
    return expr


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and tag of its table: events that fill it, send it blank, or omit it."""
    lists = {topic: F.array(*[F.lit(t) for t in TABLES[table].tag_columns]) for topic, table in routes(spark, data_dir)}
    rows = event_rows(spark, data_dir, ["tags"]).select(
        "topic", "tags", F.explode(_topic_case(lists)).alias("tag")
    )
    value = F.element_at(F.col("tags"), F.col("tag"))
    return rows.groupBy("topic", "tag").agg(
        F.count(F.when(value != "", F.lit(1))).alias("filled"),
        F.count(F.when(value == "", F.lit(1))).alias("empty"),
        F.count(F.when(value.isNull(), F.lit(1))).alias("missing"),
    )


def unlisted_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag keys that events send but their table never reads (schema drift)."""
    read = {topic: F.array(*[F.lit(t) for t in sorted(TABLES[table].consulted_tags | {"currentDate"})])
            for topic, table in routes(spark, data_dir)}
    rows = event_rows(spark, data_dir, ["tags", "vid"]).select(
        "topic", "vid", F.explode(F.map_keys("tags")).alias("tag"), _topic_case(read).alias("read_keys")
    )
    rows = rows.where(~F.array_contains("read_keys", F.col("tag")))
    return rows.groupBy("topic", "tag").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("vid").alias("visitors")
    )


def running_max_before(df: DataFrame, keys: list[str], order: str, value: str, block: int) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` at a smaller ``order`` within ``keys``.

    A window over a whole key (a Kafka partition can hold a large share of a
    topic) would sort it in one task.  Instead rows are cut into blocks of
    ``block`` consecutive ``order`` values: the window runs inside each block,
    and each block's carry-in comes from a small window over per-block maxima.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    per_block = blocked.groupBy(*keys, "_block").agg(F.max(value).alias("_block_max"))
    w_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_block", F.max("_block_max").over(w_blocks).alias("_carry"))
    w_rows = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = blocked.withColumn("_inner", F.max(value).over(w_rows))
    joined = inner.join(carry, [*keys, "_block"], "left")
    return joined.withColumn("prior_max", F.greatest("_inner", "_carry")).drop("_block", "_inner", "_carry")


def late_arrivals(spark: SparkSession, data_dir: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic and day: good messages, late ones, and the largest lateness.

    A message is late when its header time is more than an hour below the
    newest header time at lower offsets of the same Kafka partition.
    """
    rows = event_rows(spark, data_dir, ["partition", "offset", "header_ts", "dt"])
    rows = running_max_before(rows, ["topic", "partition"], "offset", "header_ts", block)
    # A difference beyond bigint counts as the largest bigint.
    shortfall = F.when(F.col("prior_max") > F.col("header_ts"),
                       F.coalesce(F.try_subtract("prior_max", "header_ts"), F.lit(2**63 - 1)))
    late = shortfall > F.lit(LATE_MS)
    return rows.groupBy("topic", "dt").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max(F.when(late, shortfall)).alias("max_lag_ms"),
    )


def quarantine_trend(spark: SparkSession, data_dir: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Quarantined messages per topic, arrival day and reason, with their share of all messages.

    Many bad messages have no readable time.  They arrived when the log says that the nearest offset at or below
    theirs was appended (table ``offset_times``); the day is null where it says nothing.
    """
    messages = classify_messages(read_messages(spark, data_dir)).select(*POSITION, "reason").distinct()
    # Times go before messages of the same offset, so "at or below" becomes "before".
    events = messages.select("topic", "partition", (F.col("offset") * 2 + 1).alias("place"), "reason",
                             F.lit(None).cast("struct<offset:bigint,ms:bigint>").alias("appended"),
                             F.lit(True).alias("is_message"))
    times = read_table(spark, data_dir, "offset_times").select(
        "topic", "partition", (F.col("offset") * 2).alias("place"), F.lit(None).cast("string").alias("reason"),
        F.struct("offset", F.unix_millis("appended_at").alias("ms")).alias("appended"), F.lit(False).alias("is_message"))
    dated = running_max_before(events.unionAll(times), ["topic", "partition"], "place", "appended", 2 * block)
    counts = dated.where("is_message").groupBy("topic", utc_day(F.col("prior_max")["ms"]).alias("dt")).agg(
        F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.col("messages"), F.col(r).alias("quarantined"),
                              (F.col(r) / F.col("messages")).alias("share")) for r in REASONS])
    return counts.select("topic", "dt", F.inline(rows))


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between client visit time and collector time, bucketed per topic."""
    rows = event_rows(spark, data_dir, ["vt", "header_ts"])
    gap = F.abs(F.try_subtract("vt", "header_ts"))
    bucket = (
        F.when(F.col("vt").isNull(), F.lit("null"))
        .when(gap < 60_000, F.lit("<1m"))
        .when(gap < 3_600_000, F.lit("<1h"))
        .when(gap < 86_400_000, F.lit("<1d"))
        .otherwise(F.lit(">=1d"))
    )
    return rows.groupBy("topic", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("events"))


def _payload_digest(df: DataFrame) -> DataFrame:
    """Positions with a fixed-size digest of key and value.

    Grouping copies by SHA-256 digests instead of the raw bytes keeps the
    shuffle at a few dozen bytes per message whatever the payload size.  A
    null key keeps a null digest, so null keys group together and apart from
    empty ones.
    """
    return df.select(
        *POSITION,
        F.sha2(F.col("key"), 256).alias("key_digest"),
        F.sha2(F.col("value"), 256).alias("value_digest"),
    )


def _distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_messages(spark, data_dir).where(F.col("value").isNotNull())
    return _payload_digest(messages).distinct()


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: payloads sent more than once at different offsets, and the extra copies."""
    per_payload = _distinct_positions(spark, data_dir).groupBy("topic", "key_digest", "value_digest").agg(
        F.count(F.lit(1)).alias("n")
    )
    repeated = per_payload.where(F.col("n") >= 2)
    return repeated.groupBy("topic").agg(
        F.count(F.lit(1)).alias("payloads"), F.sum(F.col("n") - 1).cast("bigint").alias("extra")
    )


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per distinct (topic, key, value): the one at the smallest (partition, offset).

    Keepers are found on digests, with a partial minimum in each task, so even
    a payload repeated a billion times never gathers in one of them; null keys
    group together.  The raw rows are then fetched by position.
    """
    pos = _distinct_positions(spark, data_dir)
    first = F.min(F.struct("partition", "offset")).alias("first")
    keepers = pos.groupBy("topic", "key_digest", "value_digest").agg(first).select("topic", "first.*")
    messages = read_messages(spark, data_dir).where(F.col("value").isNotNull())
    kept = messages.join(keepers, POSITION, "left_semi")
    return kept.dropDuplicates(POSITION).select(*MESSAGE_COLUMNS)


def sample_messages_by_topic(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 20260302) -> DataFrame:
    """A reproducible sample: each message position kept independently with ``fraction``.

    The decision is a hash of the position and the seed, so it does not
    depend on partitioning or reruns, and it is applied before copies are
    removed, so only the sample is shuffled.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in POSITION]), F.lit(scale))
    sample = read_messages(spark, data_dir).where(draw < F.lit(int(fraction * scale)))
    return sample.distinct()


def page_view_tracking_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page view's tracking id from its type token, URL or uuid."""
    rows = table_rows(spark, data_dir, "page_views", ["type", "u", "uuid"], with_position=True)
    return rows.select(*POSITION, "type", "u", "uuid", urls.tracking_id("type", "u", "uuid").alias("tracking_id"))


def tracking_code_full_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The r-prefixed tracking code of page-view URLs that fit the tracking pattern whole."""
    rows = table_rows(spark, data_dir, "page_views", ["u"], with_position=True)
    return rows.select(*POSITION, "u", urls.extract_full_match("u", urls.TRACKING_CODE).alias("code"))
