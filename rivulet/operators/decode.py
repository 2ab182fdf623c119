"""Decoding messages into events, and diverting the ones that cannot be decoded.

A message is *good* when

1. its value is not null,
2. the value reads as an envelope (header map, then length-prefixed body),
3. header ``timestamp`` is an optional sign plus ASCII digits within bigint,
4. the body is valid UTF-8 holding one JSON object whose event fields have
   their types (``id`` int, ``vt``/``ip`` bigint, the rest strings; JSON null
   allowed).

The first failing check is the message's quarantine reason:
``null_value``, ``envelope``, ``timestamp`` or ``body``.

Decoding is narrow (no shuffle): one output row per input row.  Dropping
repeated archive rows is left to the caller, at the narrowest projection it
needs (see :func:`rivulet.sources.archive.once_per_position`).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.envelope import envelope_body, envelope_frame
from rivulet.functions.tags import first_key_wins, put_tag
from rivulet.sources.archive import POSITION

# The event's fixed fields and their types, in body order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("name", T.StringType()),
    ("id", T.IntegerType()),
    ("vid", T.StringType()),
    ("usrid", T.StringType()),
    ("sid", T.StringType()),
    ("vt", T.LongType()),
    ("ip", T.LongType()),
    ("ua", T.StringType()),
    ("f", T.StringType()),
    ("d", T.StringType()),
    ("refurl", T.StringType()),
    ("refpvid", T.StringType()),
    ("pvid", T.StringType()),
    ("ulevel", T.StringType()),
    ("aid", T.StringType()),
    ("u", T.StringType()),
    ("cou", T.StringType()),
]
EVENT_FIELD_NAMES = [n for n, _ in EVENT_FIELDS]

_CORRUPT = "_corrupt_record"
# Tags are read as raw JSON text first and parsed as a map separately, so a
# tags value that is not an object ('' for instance) empties the map instead
# of failing the whole body.
_BODY_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in EVENT_FIELDS]
    + [T.StructField("tags", T.StringType()), T.StructField(_CORRUPT, T.StringType())]
)
_TAGS_SCHEMA = T.MapType(T.StringType(), T.StringType())
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
_TEXT_FIELDS = [n for n, t in EVENT_FIELDS if isinstance(t, T.StringType)]
# A text field's name followed by a value that is neither a string nor null: worth a closer look.
_UNQUOTED = rf'"(?:{"|".join(_TEXT_FIELDS)})"\s*:\s*(?!null\b)[^"\s]'
_VARIANTS = ", ".join(f"{n} variant" for n in _TEXT_FIELDS)

DAY_MS = 86_400_000
# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31: the range a date column holds.
_MIN_DAY, _MAX_DAY = -719_162, 2_932_896

REASONS = ("null_value", "envelope", "timestamp", "body")

DECODED_COLUMNS = POSITION + ["header_ts", "dt"] + EVENT_FIELD_NAMES + ["tags", "headers"]


def header_timestamp(text: Column) -> Column:
    """Epoch milliseconds from header text: optional sign plus ASCII digits within bigint."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond instant as 'yyyy-MM-dd'.

    Plain day arithmetic, so the session time zone cannot shift it.
    """
    days = F.floor(epoch_ms / F.lit(DAY_MS))
    in_range = days.between(_MIN_DAY, _MAX_DAY)
    return F.when(in_range, F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")).cast("string"))


def day_in_zone(epoch_ms: Column, zone: str) -> Column:
    """Calendar day of an epoch-millisecond instant in ``zone`` as 'yyyy-MM-dd'."""
    if zone in ("UTC", "Z", "+00:00", "GMT"):
        return utc_day(epoch_ms)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.timestamp_millis(epoch_ms).cast("timestamp_ntz"))
    return F.to_date(local).cast("string")


def texts_are_strings(body: Column) -> Column:
    """Whether every text field of a JSON event is a string, null or absent."""
    event = F.from_json(body, _VARIANTS)
    kinds = [F.coalesce(F.schema_of_variant(event[n]), F.lit("VOID")).isin("STRING", "VOID") for n in _TEXT_FIELDS]
    return reduce(and_, kinds)


def classify_messages(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every message with its decoded event columns and a ``reason`` (null when good).

    Only the envelope framing runs in Python (Arrow-batched); the body slice,
    UTF-8 check, JSON parse and validation are JVM expressions.
    """
    frame = envelope_frame("value")
    staged = messages.select(
        *[F.col(c) for c in ("key", "value", "topic", "partition", "offset")],
        frame.alias("_frame"),
    )
    body_bytes = envelope_body(F.col("value"), F.col("_frame"))
    ts_text = F.col("_frame.headers")["timestamp"]
    staged = staged.select(
        "*",
        header_timestamp(ts_text).alias("header_ts"),
        F.when(F.is_valid_utf8(body_bytes), body_bytes.cast("string")).alias("_body"),
    )
    parsed = F.from_json(F.col("_body"), _BODY_SCHEMA, _JSON_OPTIONS)
    # As a generated row, the event is parsed once: a filter on the reason would otherwise be moved below this step
    # and parse it again for each of its conditions.
    staged = staged.select("*", F.explode(F.array(parsed)).alias("_event"))
    # One JSON object: the parser ignores what follows the first value, so the text is also read as the
    # only element of a list.
    stripped = F.trim(F.col("_body"), F.lit(" \t\n\r"))
    listed = F.from_json(F.concat(F.lit("["), "_body", F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    one_object = stripped.startswith("{") & stripped.endswith("}") & (F.size(listed) == 1)
    body_ok = (
        F.col("_body").isNotNull()
        & F.col("_event").isNotNull()
        & F.col("_event")[_CORRUPT].isNull()
        & one_object
        & (~F.col("_body").rlike(_UNQUOTED) | texts_are_strings(F.col("_body")))
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_frame").isNull(), F.lit("envelope"))
        .when(F.col("header_ts").isNull(), F.lit("timestamp"))
        .when(~F.coalesce(body_ok, F.lit(False)), F.lit("body"))
    )
    dt = day_in_zone(F.col("header_ts"), zone)
    is_object = F.col("_body").rlike(r'"tags"\s*:\s*\{')  # a string may hold JSON too, but has no tags
    raw_tags = F.from_json(F.when(is_object, F.col("_event.tags")), _TAGS_SCHEMA)
    tags = F.coalesce(first_key_wins(raw_tags), F.create_map().cast(_TAGS_SCHEMA))
    return staged.select(
        "key",
        "value",
        *POSITION,
        "header_ts",
        dt.alias("dt"),
        *[F.col("_event")[n].alias(n) for n in EVENT_FIELD_NAMES],
        put_tag(tags, "currentDate", dt).alias("tags"),
        F.col("_frame.headers").alias("headers"),
        reason.alias("reason"),
    )


def decode(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Good messages as events: position, header time, day, fields, tags, headers.

    Tag ``currentDate`` is set to the ingest day, replacing any sent value.
    One row per input row; callers drop archive copies where they need to.
    """
    return classify_messages(messages, zone).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejected(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Messages that fail decoding, with position, reason and raw bytes."""
    return (
        classify_messages(messages, zone)
        .where(F.col("reason").isNotNull())
        .select(*POSITION, "reason", "value")
    )
