"""Ingestion jobs: message topic -> event table rows.

Each ``<table>(spark, data_dir)`` loads the topic's good messages into its
day-partitioned table, one row per message position, and returns the table
(:func:`load_table`).  Reports that need only some columns of the archive's
events take them from :func:`table_rows`, :func:`web_rows` or
:func:`event_rows`, which write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import urls
from rivulet.operators.decode import classify_messages, decode
from rivulet.operators.tables import TABLES, WEB_TOPICS, project
from rivulet.session import path_exists, scratch_dir
from rivulet.sources.archive import POSITION, once_per_position, read_messages, spread
from rivulet.streaming import flows


def topic_events(spark: SparkSession, data_dir: str, topics: str | list[str] | tuple) -> DataFrame:
    """Decoded good events of some topics (archive copies not yet removed)."""
    topics = [topics] if isinstance(topics, str) else list(topics)
    messages = read_messages(spark, data_dir).where(F.col("topic").isin(topics))
    return decode(messages)


def table_rows(spark: SparkSession, data_dir: str, table: str, columns: list[str] | None = None,
               with_position: bool = False) -> DataFrame:
    """Rows of one event table built from the archive, each message position once.

    ``columns`` narrows the projection *before* archive copies are removed,
    so the de-duplicating shuffle only carries what the caller needs.
    """
    spec = TABLES[table]
    messages = spread(read_messages(spark, data_dir).where(F.col("topic") == spec.topic))
    rows = project(decode(messages), spec, keep=POSITION)
    wanted = columns if columns is not None else spec.column_names
    rows = once_per_position(rows.select(*POSITION, *wanted))
    return rows if with_position else rows.select(*wanted)


def web_rows(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Rows of the six web tables, narrowed to columns they all define alike.

    The web tables share the fixed fields, ``site``, ``lang`` and ``dt``, so
    one scan decodes all six topics instead of one scan per table.  ``topic``
    is also available.  Each message position counts once.
    """
    events = topic_events(spark, data_dir, WEB_TOPICS)
    derived = {
        "site": urls.resolve_site("tags", "u"),
        "lang": urls.resolve_lang("tags", "u"),
    }
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in columns]
    rows = events.select(*POSITION, *cols)
    return once_per_position(rows).select(*columns)


def event_rows(spark: SparkSession, data_dir: str, columns: list, topics=None) -> DataFrame:
    """Good events narrowed to their position plus ``columns`` (names or
    aliased Columns), each message position once."""
    messages = read_messages(spark, data_dir)
    if topics is not None:
        messages = messages.where(F.col("topic").isin(list(topics)))
    extra = [c for c in columns if not (isinstance(c, str) and c in POSITION)]
    return once_per_position(decode(messages).select(*POSITION, *extra))


def load_table(spark: SparkSession, data_dir: str, table: str, out_dir: str | None = None, **options) -> DataFrame:
    """Load one topic's messages into its table and return the table.

    The route appends good rows to their days, diverts bad messages to the quarantine table, and records the
    offsets after the write.  With the ``out_dir`` of an earlier run it goes on where that one stopped.
    ``options`` are those of :func:`rivulet.streaming.flows.start_routes`.
    """
    out_dir = out_dir or scratch_dir(spark, f"load-{table}")
    flows.finish(flows.start_routes(spark, data_dir, [(TABLES[table].topic, table)], f"{out_dir}/tables",
                                    f"{out_dir}/checkpoints", **options))
    if not path_exists(spark, f"{out_dir}/tables/{table}"):
        return spark.createDataFrame([], TABLES[table].schema)  # no message has reached this table
    return flows.read_stream_table(spark, table, f"{out_dir}/tables")


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation log: placement, algorithm and browser per event."""
    return load_table(spark, data_dir, "recommendations")


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, partitioned by day and event code."""
    return load_table(spark, data_dir, "page_views")


def searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches: keyword, paging, facets and test arm per search."""
    return load_table(spark, data_dir, "searches")


def product_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product exposures: product, position, price, seller and campaign."""
    return load_table(spark, data_dir, "product_impressions")


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, with guarded tags resolved and a logged-in flag."""
    return load_table(spark, data_dir, "clicks")


def subject_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures of themed content."""
    return load_table(spark, data_dir, "subject_impressions")


def app_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """App actions: screen, position and item per action."""
    return load_table(spark, data_dir, "app_actions")


def app_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """App device reports: device, network and location."""
    return load_table(spark, data_dir, "app_devices")


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Android app events: page flow, durations, push and coupon."""
    return load_table(spark, data_dir, "app_events")


def app_events_ios(spark: SparkSession, data_dir: str) -> DataFrame:
    """iOS app events."""
    return load_table(spark, data_dir, "app_events_ios")


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good archived message decoded: headers, typed fields, tags, ingest day.

    Archive copies are removed on the raw rows, before decoding, because the
    decoded rows hold maps.
    """
    return decode(once_per_position(read_messages(spark, data_dir)))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message position that cannot be decoded, with its reason and raw bytes."""
    bad = classify_messages(read_messages(spark, data_dir)).where(F.col("reason").isNotNull())
    return once_per_position(bad.select(*POSITION, "reason", "value"))
