"""Bodies that must be quarantined, payloads that repeat, and offsets that arrive out of order."""

from pyspark.sql import functions as F

from rivulet.operators.decode import classify_messages
from rivulet.operators.tables import TABLES
from rivulet.plans import quality
from rivulet.sources.archive import MESSAGE_SCHEMA, read_messages
from rivulet.streaming import flows

# An envelope with one header, timestamp 1704067200000, and room for a body.
HEAD = bytes.fromhex("021274696d657374616d701a3137303430363732303030303000")


def envelope(body: bytes) -> bytes:
    size, out = 2 * len(body), b""
    while size > 127:
        out, size = out + bytes([size & 127 | 128]), size >> 7
    return HEAD + out + bytes([size]) + body


def test_only_one_typed_object_is_an_event(spark):
    # Made-up bodies: the first five are deliberately malformed.
    bodies = [b'{"vid":5}', b'{"u":{"a":1}}', b"{'name':'x'}", b'{"name":"a"}{"name":"b"}', b'{"name":"a"} x }',
              b'{"vid":null}', b'{"vid":"5","tags":{"f":1,"f":"2"}}', b'{"tags":"{\\"a\\":\\"1\\"}"}']
    rows = [(None, envelope(b), "t", 0, k) for k, b in enumerate(bodies)]
    got = classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r.reason for r in got] == ["body"] * 5 + [None] * 3
    assert got[6].tags["f"] == "1" and set(got[7].tags) == {"currentDate"}


def test_one_message_stays_of_each_payload(spark, odd):
    first = {}
    for r in read_messages(spark, odd).where("value is not null").collect():
        payload, place = (r.topic, r.key and bytes(r.key), bytes(r.value)), (r.partition, r.offset)
        first[payload] = min(place, first.get(payload, place))
    got = [(r.topic, r.partition, r.offset) for r in quality.dedup_messages(spark, odd).collect()]
    assert sorted(got) == sorted((topic, *place) for (topic, _, _), place in first.items())


def test_offsets_may_arrive_in_any_order(spark, odd, scratch):
    spec = TABLES["clicks"]
    messages = read_messages(spark, odd).where(F.col("topic") == spec.topic)
    write = flows.route_writer(spec, spec.topic, scratch)
    for k in (2, 0, 3, 1):
        write(messages.where((F.col("offset") % 4 == k) | (F.col("offset") % 7 == k)), k)
    whole = f"{scratch}/whole"
    flows.route_writer(spec, spec.topic, whole)(messages, 0)
    rows = lambda folder: sorted(map(str, flows.read_stream_table(spark, "clicks", folder).collect()))
    assert rows(scratch) == rows(whole) and len(rows(whole)) > 100
