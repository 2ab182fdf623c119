"""A keyed visitor profile maintained by daily upserts.

The profile holds, per visitor: first/last seen, event count, the latest
non-empty user id and the latest country.  Every field merges
associatively (min, max, sum, latest-by-key), so folding days in any order
gives the same table as one build over everything.

Versions are immutable folders ``v000001, v000002, ...`` next to an
``applied`` table recording which day produced which version.  An upsert
writes the next version and then records the day; re-running a recorded
day changes nothing, and readers always see a complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.tags import non_empty
from rivulet.plans.ingest import event_rows
from rivulet.session import path_exists, scratch_dir, shared_dir

PROFILE_COLUMNS = ["vid", "first_seen", "last_seen", "events", "last_usrid", "last_cou"]


def day_summary(events: DataFrame) -> DataFrame:
    """One profile row per visitor from a set of events (with order keys kept)."""
    order = F.struct("header_ts", "topic", "partition", "offset")
    usrid_key = F.when(non_empty(F.col("usrid")), order)
    cou_key = F.when(F.col("cou").isNotNull(), order)
    return events.groupBy("vid").agg(
        F.min("header_ts").alias("first_seen"),
        F.max("header_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.max_by(F.col("usrid"), usrid_key).alias("last_usrid"),
        F.max(usrid_key).alias("usrid_key"),
        F.max_by(F.col("cou"), cou_key).alias("last_cou"),
        F.max(cou_key).alias("cou_key"),
    )


def merge_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two profile tables keyed by vid."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.vid") == F.col("n.vid"), "full")

    def latest(value: str, key: str):
        newer = F.col(f"o.{key}").isNull() | (F.col(f"n.{key}").isNotNull() & (F.col(f"n.{key}") > F.col(f"o.{key}")))
        return (F.when(newer, F.col(f"n.{value}")).otherwise(F.col(f"o.{value}")).alias(value),
                F.when(newer, F.col(f"n.{key}")).otherwise(F.col(f"o.{key}")).alias(key))

    return joined.select(
        F.coalesce("o.vid", "n.vid").alias("vid"),
        F.least("o.first_seen", "n.first_seen").alias("first_seen"),
        F.greatest("o.last_seen", "n.last_seen").alias("last_seen"),
        (F.coalesce("o.events", F.lit(0)) + F.coalesce("n.events", F.lit(0))).alias("events"),
        *latest("last_usrid", "usrid_key"),
        *latest("last_cou", "cou_key"),
    )


class ProfileTable:
    """Versioned profile folder with a record of applied days."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _applied(self) -> DataFrame | None:
        path = f"{self.root}/applied"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def current_version(self) -> int:
        applied = self._applied()
        if applied is None:
            return 0
        return applied.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def has_day(self, day: str) -> bool:
        applied = self._applied()
        return applied is not None and not applied.where(F.col("dt").eqNullSafe(F.lit(day))).isEmpty()

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version == 0:
            return None
        return self.spark.read.parquet(f"{self.root}/v{version:06d}")

    def upsert_day(self, day: str, events: DataFrame) -> bool:
        """Merge one day's events into the profile; False if the day was already applied."""
        if self.has_day(day):
            return False
        summary = day_summary(events.where(F.col("dt").eqNullSafe(F.lit(day))))
        current = self.read()
        merged = summary if current is None else merge_profiles(current, summary)
        version = self.current_version() + 1
        merged.write.mode("overwrite").parquet(f"{self.root}/v{version:06d}")
        self.spark.createDataFrame([(day, version)], "dt string, version int").write.mode("append").parquet(
            f"{self.root}/applied")
        return True


def visitor_profile_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the visitor profile by upserting each day's good events in day order."""
    table = ProfileTable(spark, root or scratch_dir(spark, "profiles"))
    events = event_rows(spark, data_dir, ["dt", "vid", "usrid", "cou", "header_ts"]).where(non_empty(F.col("vid")))
    # Decode once: the narrow projection is checkpointed to the shared folder
    # and every day's upsert reads its slice from there.
    shared_dir(spark)
    events = events.checkpoint(eager=True)
    days = [r["dt"] for r in events.select("dt").distinct().orderBy("dt").collect()]
    for day in days:
        table.upsert_day(day, events)
    profile = table.read()
    if profile is None:
        return spark.createDataFrame([], "vid string, first_seen bigint, last_seen bigint, events bigint, "
                                         "last_usrid string, last_cou string")
    return profile.select(*PROFILE_COLUMNS)
