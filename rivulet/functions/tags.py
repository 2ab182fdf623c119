"""Tag-map column functions.

Events carry an open ``map<string,string>`` of tags.  Table columns read
tags by exact, case-sensitive key.  A missing tag and a JSON-null tag both
read as '' in a table column, while the event's fixed fields keep their
nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag(tags: Column | str, key: str) -> Column:
    """Value of tag ``key``; '' when absent or null.  No trimming."""
    return F.coalesce(_col(tags)[key], F.lit(""))


def non_empty(value: Column | str) -> Column:
    """True when a value is neither null nor ''.  White space counts as content."""
    value = _col(value)
    return F.coalesce(value.isNotNull() & (value != F.lit("")), F.lit(False))


def guarded_tag(tags: Column | str, guard: str, key: str) -> Column:
    """Tag ``key`` read only when tag ``guard`` is present.

    '' when the guard is absent or null; otherwise the value tag, falling back
    to the guard's own value when the value tag is absent.
    """
    tags = _col(tags)
    return F.when(tags[guard].isNull(), F.lit("")).otherwise(F.coalesce(tags[key], tags[guard]))


def item_code(tags: Column | str) -> Column:
    """Clicked item: '' without ``loc``; else tag ``item_code``; else ``loc`` when
    it is 7-12 ASCII digits; else tag ``itemcode``; else ''."""
    tags = _col(tags)
    loc = tags["loc"]
    return (
        F.when(loc.isNull(), F.lit(""))
        .when(tags["item_code"].isNotNull(), tags["item_code"])
        .when(loc.rlike(r"\A[0-9]{7,12}\z"), loc)
        .otherwise(F.coalesce(tags["itemcode"], F.lit("")))
    )


def first_key_wins(tags: Column | str) -> Column:
    """Drop repeated keys from a map, keeping each key's first value.

    JSON objects may repeat a key; Spark's JSON reader keeps every entry and a
    lookup returns the first, so the first one is the value that counts.  The
    lambda-based rebuild only runs for the rare maps that repeat a key; the
    test for repeats is a code-generated hash of the keys.
    """
    tags = _col(tags)
    entries = F.map_entries(tags)
    keys = F.map_keys(tags)
    unique = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    repeats = F.size(F.array_distinct(keys)) < F.size(tags)
    return F.when(repeats, F.map_from_entries(unique)).otherwise(tags)


def put_tag(tags: Column | str, key: str, value: Column) -> Column:
    """Set tag ``key`` to ``value``, replacing whatever value was sent.

    Maps that do not hold the key yet (nearly all) take a plain
    ``map_concat``; only the others are filtered first.
    """
    tags = _col(tags)
    added = F.create_map(F.lit(key), value)
    kept = F.map_filter(tags, lambda k, v: k != F.lit(key))
    return F.when(F.map_contains_key(tags, F.lit(key)), F.map_concat(kept, added)).otherwise(
        F.map_concat(tags, added))
