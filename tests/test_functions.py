"""Edge vectors for the column functions: URL rules, tracking ids, tags, days, envelopes."""

import random

import brute
import pyarrow as pa
from pyspark.sql import functions as F

from rivulet.functions import tags as tagfn
from rivulet.functions import urls
from rivulet.functions.envelope import read_frames
from rivulet.functions.text import leading_number, normalize_keyword
from rivulet.operators.decode import header_timestamp, utc_day

URL_CASES = [
    (None, None, None),
    ("http://www.shop.example/", "www", "en"),
    ("https://m.shop.example/p/1", "wap", "en"),
    ("http://m.ru.shop.example/", "wap", "ru"),
    ("https://m.de.shop.example/a#3|x", "wap", "de"),
    ("http://fr.shop.example/", "www", "fr"),
    ("https://tr.shop.example/?q=1", "www", "tr"),
    ("http://app.shop.example/", "app", ""),
    ("http://seller.shop.example/", "www", ""),
    ("http://www.partner.example/", "dhp", "en"),
    ("http://www.shop.example/?r=partner.example", "dhp", "en"),
    ("http://es.shop.example/?r=partner.example", "www", "es"),
    ("HTTP://M.SHOP.EXAMPLE/", "www", "en"),
    ("", "www", "en"),
    ("http://mxshop.example/", "wap", "en"),
    ("http://m.shop.example.other.test/", "wap", "en"),
    ("http://m.nl.shop.example/", "www", "en"),
    ("m.shop.example/", "www", "en"),
]


def test_url_rules(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URL_CASES], "u string")
    got = df.select("u", urls.site_from_url("u").alias("s"), urls.lang_from_url("u").alias("l")).collect()
    assert [(r.u, r.s, r.l) for r in got] == URL_CASES


def test_resolve_site_and_lang_prefer_tags(spark):
    df = spark.createDataFrame(
        [({"site": "app", "lang": "nl"}, "http://m.shop.example/"), ({"site": "", "lang": ""}, None),
         ({}, "http://m.ru.shop.example/")],
        "tags map<string,string>, u string")
    got = df.select(urls.resolve_site("tags", "u").alias("s"), urls.resolve_lang("tags", "u").alias("l")).collect()
    assert [(r.s, r.l) for r in got] == [("app", "nl"), ("www", "en"), ("wap", "ru")]


H = "ff808081463705700146478613b15c07"
U = "http://m.shop.example/cart"
TRACKING_CASES = [
    ("1;searl|592625484", "", "111", "592625484"),
    (f"3|{H}:108:r1413242196", U, "111", "r1413242196"),
    ("1;searl%7C592625484", "", "111", "592625484"),
    (f"3%7C{H}:108:r1413242196", U, "111", "r1413242196"),
    (f"3%7C{H}:108:r14132asdg196", U, "111", "111"),
    (f"3%7C{H}:108:r14132asdg196", f"{U}#3%7C{H}:108:r1413242196", "", "r1413242196"),
    ("a|7", "", "111", "7"),
    ("a|,x", "", "111", ""),
    ("a|123456|x", "", "111", ""),
    ("3|8a80:108:r1413242196", "", "111", "8"),
    ("3|ff:1:r1234567890123", "", "", "r123456789012"),
    ("a%7c123456", "", "111", "111"),
    ("", "", None, ""),
    ("a|123456\n", "", "111", "111"),
    (None, None, "111", "111"),
]


def test_tracking_ids(spark):
    df = spark.createDataFrame([c[:3] for c in TRACKING_CASES], "t string, u string, id string")
    got = [r[0] for r in df.select(urls.tracking_id("t", "u", "id")).collect()]
    assert got == [c[3] for c in TRACKING_CASES]


def test_full_match_extract(spark):
    df = spark.createDataFrame([("x|a:b:r1234567",), ("x|a:b:r1234567\n",), (None,), ("r1234567",)], "u string")
    got = [r[0] for r in df.select(urls.extract_full_match("u", urls.TRACKING_CODE)).collect()]
    assert got == ["r1234567", "", "", ""]


def test_non_empty_and_guards(spark):
    df = spark.createDataFrame(
        [({"page_type": "b"},), ({"pt": "", "page_type": "b"},), ({"pt": "a"},), ({"loc": "top", "item_code": "9"},),
         ({"loc": "1234567"},), ({"loc": "top", "itemcode": "8"},), ({"loc": None, "item_code": "9"},)],
        "tags map<string,string>")
    got = df.select(tagfn.guarded_tag("tags", "pt", "page_type").alias("g"), tagfn.item_code("tags").alias("i")).collect()
    assert [r.g for r in got] == ["", "b", "a", "", "", "", ""]
    assert [r.i for r in got] == ["", "", "", "9", "1234567", "8", ""]
    flags = spark.createDataFrame([(None,), ("",), (" ",)], "v string").select(tagfn.non_empty("v")).collect()
    assert [r[0] for r in flags] == [False, False, True]


def test_put_tag_and_first_key(spark):
    df = spark.sql("select from_json('{\"a\":\"1\",\"a\":\"2\",\"currentDate\":\"1999-01-01\"}', "
                   "'map<string,string>') as t")
    row = df.select(tagfn.put_tag(tagfn.first_key_wins("t"), "currentDate", F.lit("2024-01-01")).alias("t")).first()
    assert row.t == {"a": "1", "currentDate": "2024-01-01"}


def test_header_days(spark):
    cases = [("1704067199999", "2023-12-31"), ("1704067200000", "2024-01-01"), ("1709164800000", "2024-02-29"),
             ("-1", "1969-12-31"), ("+5", "1970-01-01"), ("abc", None), ("1.5", None), (" 12 ", None), ("", None),
             ("12\n", None), ("99999999999999999999", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(utc_day(header_timestamp(F.col("t")))).collect()]
    assert got == [d for _, d in cases]


ENVELOPES = {
    "one block": "021274696d657374616d701a3137303430363732303030303000047b7d",
    "negative count": "01301274696d657374616d701a3137303430363732303030303000047b7d",
    "two blocks": "021274696d657374616d701a31373034303637323030303030020268026100047b7d",
    "trailing byte": "021274696d657374616d701a3137303430363732303030303000047b7dff",
    "no headers": "00047b7d",
    "truncated": "021274696d657374616d701a3137303430363732303030303000047b",
}


def test_envelope_framing():
    def body(name):
        buf = bytes.fromhex(ENVELOPES[name])
        f = read_frames(pa.array([buf], pa.binary()))[0].as_py()
        return None if f is None else (dict(f["headers"]), buf[f["body_pos"] - 1:f["body_pos"] - 1 + f["body_len"]])

    ts = {"timestamp": "1704067200000"}
    assert body("one block") == (ts, b"{}")
    assert body("negative count") == (ts, b"{}")
    assert body("two blocks") == (dict(ts, h="a"), b"{}")
    assert body("trailing byte") == (ts, b"{}")
    assert body("no headers") == ({}, b"{}")
    assert body("truncated") is None


def test_frames_of_damaged_envelopes(odd):
    # The archive's values, and copies that are cut or have random bytes put into their headers.
    rng, values = random.Random(2), [m["value"] for m in brute.load_messages(odd)]
    for value in [v for v in values if v] * 4:
        damaged = bytearray(value)
        for _ in range(rng.randint(1, 3)):
            damaged[rng.randrange(min(len(value), 80))] = rng.choice([0, 1, 2, 127, 128, 255, rng.randrange(256)])
        values.append(bytes(damaged[:rng.choice([len(value), rng.randint(0, len(value))])]))
    frames = read_frames(pa.array([None, *values], pa.binary()).slice(1)).to_pylist()
    for value, frame in zip(values, frames):
        try:
            want = value and brute.read_envelope(value)
        except brute.Bad:
            want = None
        at = frame and frame["body_pos"] - 1
        assert (frame and (dict(frame["headers"]), value[at:at + frame["body_len"]])) == (want or None)


def test_keyword_and_price(spark):
    df = spark.createDataFrame([("  Gold　\tTOOL  ",), ("ÉCRAN",), ("   ",), (None,)], "k string")
    assert [r[0] for r in df.select(normalize_keyword("k")).collect()] == ["gold tool", "écran", "", None]
    prices = spark.createDataFrame([("US $12.99",), ("12,99",), ("12.99-18.19",), ("free",), ("7",)], "p string")
    assert [r[0] for r in prices.select(leading_number("p")).collect()] == [12.99, 12.99, 12.99, None, 7.0]
