"""Framing of the message envelope.

Each message value is one bare Avro record (no container file, no schema id)
of the shape::

    {"type": "record", "name": "Event", "fields": [
        {"name": "headers", "type": {"type": "map", "values": "string"}},
        {"name": "body", "type": "bytes"}]}

Avro's binary encoding is public: a map is a sequence of blocks, each led by
a zigzag-varint item count; a negative count is followed by the block's byte
size; a zero count ends the map.  Strings and bytes are a zigzag-varint
length followed by that many bytes.  Bytes after the record are ignored.

Spark ships no Avro reader in this distribution, so the framing is read by a
small UDF on Arrow columns.  All messages of a batch advance together: each
step reads one number or one header of every message that is not done, in
a few array operations.  The UDF returns only the header map and the
position and length of the body inside ``value``; the body itself is sliced,
validated and parsed by built-in JVM expressions, so payload bytes never travel
back from Python.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME_TYPE = T.StructType(
    [
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("body_pos", T.IntegerType()),
        T.StructField("body_len", T.IntegerType()),
    ]
)

_ARROW_FIELDS = [
    pa.field("headers", pa.map_(pa.string(), pa.string())),
    pa.field("body_pos", pa.int32()),
    pa.field("body_len", pa.int32()),
]
_LARGEST = np.iinfo(np.int64).max


# Ship this module's code with the UDF so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read_longs(data: np.ndarray, at: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A zigzag varint (at most 10 bytes) from each place ``at``: the numbers, the places after them, and which are whole.

    Numbers that don't fit 64 bits count as the largest one; nothing is that long.
    """
    at, bits = at.copy(), np.zeros(len(at), np.uint64)
    whole, too_large, going = np.zeros(len(at), bool), np.zeros(len(at), bool), np.arange(len(at))
    for shift in range(0, 70, 7):
        going = going[at[going] < stop[going]]
        if not len(going):
            break
        byte = data[at[going]]
        at[going] += 1
        bits[going] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
        if shift == 63:
            too_large[going] = byte & 127 > 1
        whole[going[byte < 128]] = True
        going = going[byte >= 128]
    numbers = (bits >> np.uint64(1)).view(np.int64) ^ -(bits & np.uint64(1)).view(np.int64)
    numbers[too_large] = _LARGEST
    return numbers, at, whole


def _strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts at some places as an array, and which are valid; an invalid one is empty."""
    raw = _gathered(data, start, size)
    ends = np.cumsum(size)
    foreign = np.append(0, np.cumsum(raw > 127))
    valid = np.ones(len(size), bool)
    for k in np.flatnonzero(foreign[ends] > foreign[ends - size]):  # headers are ASCII as a rule
        try:
            raw[ends[k] - size[k]:ends[k]].tobytes().decode("utf-8")
        except UnicodeDecodeError:
            valid[k] = False
    if not valid.all():
        size = np.where(valid, size, 0)
        raw, ends = _gathered(data, start, size), np.cumsum(size)
    offsets = np.append(0, ends).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(raw)), valid


def _gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    ends = np.cumsum(size)
    return data[np.arange(size.sum()) + np.repeat(start - ends + size, size)]


def read_frames(values: pa.Array) -> pa.Array:
    """Header map and body span of each envelope; null for values that are null or can't be read as one.

    A header key repeated across blocks keeps its last value, as a map reader would.  ``body_pos`` is 1-based so
    it can feed ``substring`` directly.
    """
    values = values.cast(pa.binary())
    bounds = np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset).astype(np.int64) if len(
        values) else np.zeros(1, np.int64)
    data = np.frombuffer(values.buffers()[2] or b"\0", np.uint8)
    first, stop, at = bounds[:-1], bounds[1:], bounds[:-1].copy()
    good = values.is_valid().to_numpy(zero_copy_only=False).copy()
    left, rows, found = np.zeros(len(values), np.int64), np.flatnonzero(good), []

    def numbers(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next number of each row, for the rows that have one; the others are marked as bad."""
        read, at[rows], whole = _read_longs(data, at[rows], stop[rows])
        good[rows[~whole]] = False
        return rows[whole], read[whole]

    def spans(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next length and that many bytes of each row, for the rows that have them."""
        rows, size = numbers(rows)
        fits = (size >= 0) & (size <= stop[rows] - at[rows])
        good[rows[~fits]] = False
        rows, size = rows[fits], size[fits]
        start = at[rows]
        at[rows] += size
        return rows, start, size

    while len(rows):
        starting, count = numbers(rows[left[rows] == 0])
        numbers(starting[count < 0])  # the block's size in bytes
        left[starting] = np.abs(np.maximum(count, -_LARGEST))
        rows = rows[good[rows] & (left[rows] > 0)]
        keyed, key_start, key_size = spans(rows)
        rows, start, size = spans(keyed)
        both = np.isin(keyed, rows, assume_unique=True)
        left[rows] -= 1
        found.append(np.stack([rows, key_start[both], key_size[both], start, size]))

    rows, body, length = spans(np.flatnonzero(good))
    span = np.zeros((2, len(values)), np.int32)
    span[:, rows] = body - first[rows] + 1, length

    owner, key_start, key_size, start, size = np.concatenate([np.zeros((5, 0), np.int64), *found], axis=1)
    order = np.argsort(owner, kind="stable")
    order = order[good[owner[order]]]
    owner = owner[order]
    keys, key_valid = _strings(data, key_start[order], key_size[order])
    texts, valid = _strings(data, start[order], size[order])
    good[owner[~(key_valid & valid)]] = False
    last = _last_of_each(owner, keys)
    kept = last[good[owner[last]]]
    offsets = np.searchsorted(owner[kept], np.arange(len(values) + 1)).astype(np.int32)
    headers = pa.MapArray.from_arrays(pa.array(offsets), keys.take(pa.array(kept)), texts.take(pa.array(kept)))
    return pa.StructArray.from_arrays([headers, pa.array(span[0]), pa.array(span[1])], fields=_ARROW_FIELDS,
                                      mask=pa.array(~good))


def _last_of_each(owner: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Places of the last entry of each owner and key, in order."""
    number = keys.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    pair = owner * (len(keys) + 1) + number
    return np.sort(len(pair) - 1 - np.unique(pair[::-1], return_index=True)[1])


# Declared non-deterministic only so that Catalyst never copies the call into
# a pushed-down filter: the frame is computed exactly once per row.
_frame_once = F.arrow_udf(read_frames, FRAME_TYPE).asNondeterministic()


def envelope_frame(value: Column | str) -> Column:
    """Column of ``struct<headers, body_pos, body_len>``; null if unreadable."""
    return _frame_once(F.col(value) if isinstance(value, str) else value)


def envelope_body(value: Column | str, frame: Column) -> Column:
    """The body bytes of an envelope whose frame was read by ``envelope_frame``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.substring(value, frame["body_pos"], frame["body_len"])
