"""Brute-force, single-process re-statement of the jobs, for comparison in tests.

Written independently of the library: its own envelope reader, Python's
JSON parser with strict type checks, and plain loops.  Only usable on small
inputs.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

INT32 = (-(1 << 31), (1 << 31) - 1)
INT64 = (-(1 << 63), (1 << 63) - 1)
STRING_FIELDS = ["name", "vid", "usrid", "sid", "ua", "f", "d", "refurl", "refpvid", "pvid", "ulevel", "aid", "u",
                 "cou"]


def load_messages(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/messages.parquet").to_pylist()


def unique_positions(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


class Bad(Exception):
    pass


def _varint(b: bytes, i: int):
    shift = value = 0
    while True:
        if i >= len(b):
            raise Bad
        c = b[i]
        i += 1
        value |= (c & 0x7F) << shift
        shift += 7
        if not c & 0x80:
            break
        if shift > 70:
            raise Bad
    return (value >> 1) ^ -(value & 1), i


def _chunk(b: bytes, i: int):
    n, i = _varint(b, i)
    if n < 0 or i + n > len(b):
        raise Bad
    return b[i:i + n], i + n


def read_envelope(b: bytes):
    headers = {}
    i = 0
    while True:
        count, i = _varint(b, i)
        if count == 0:
            break
        if count < 0:
            _, i = _varint(b, i)
            count = -count
        for _ in range(count):
            k, i = _chunk(b, i)
            v, i = _chunk(b, i)
            try:
                headers[k.decode("utf-8")] = v.decode("utf-8")
            except UnicodeDecodeError:
                raise Bad
    body, i = _chunk(b, i)
    return headers, body


def _pairs_first(pairs):
    d = {}
    for k, v in pairs:
        if k not in d:
            d[k] = v
    return d


def classify(row: dict):
    """(reason or None, event dict or None)."""
    v = row["value"]
    if v is None:
        return "null_value", None
    try:
        headers, body = read_envelope(v)
    except Bad:
        return "envelope", None
    ts = headers.get("timestamp")
    if ts is None or not re.fullmatch(r"[+-]?[0-9]+", ts, flags=re.ASCII) or not INT64[0] <= int(ts) <= INT64[1]:
        return "timestamp", None
    try:
        text = body.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_pairs_first)
    except (UnicodeDecodeError, ValueError):
        return "body", None
    if not isinstance(obj, dict):
        return "body", None
    for f, lo_hi in (("id", INT32), ("vt", INT64), ("ip", INT64)):
        x = obj.get(f)
        if x is not None and (isinstance(x, bool) or not isinstance(x, int) or not lo_hi[0] <= x <= lo_hi[1]):
            return "body", None
    for f in STRING_FIELDS:
        x = obj.get(f)
        if x is not None and not isinstance(x, str):
            return "body", None
    header_ts = int(ts)
    import datetime
    dt = (datetime.date(1970, 1, 1) + datetime.timedelta(days=header_ts // 86_400_000)).isoformat()
    tags = obj.get("tags")
    tags = dict(tags) if isinstance(tags, dict) else {}
    tags["currentDate"] = dt
    ev = {f: obj.get(f) for f in ["name", "id", "vid", "usrid", "sid", "vt", "ip", "ua", "f", "d", "refurl",
                                   "refpvid", "pvid", "ulevel", "aid", "u", "cou"]}
    ev.update(topic=row["topic"], partition=row["partition"], offset=row["offset"], header_ts=header_ts, dt=dt,
              tags=tags, headers=headers)
    return None, ev


def good_events(data_dir: str) -> list[dict]:
    out = []
    for r in unique_positions(load_messages(data_dir)):
        reason, ev = classify(r)
        if reason is None:
            out.append(ev)
    return out


def bad_messages(data_dir: str) -> dict:
    out = {}
    for r in unique_positions(load_messages(data_dir)):
        reason, _ = classify(r)
        if reason is not None:
            out[(r["topic"], r["partition"], r["offset"])] = reason
    return out


# --- URL rules, written as plain Python regexes ---------------------------------------------

def _m(pattern: str, s: str) -> bool:
    # Java's '.' excludes line terminators; so does this class.
    pattern = pattern.replace(".*", "[^\n\r\u0085\u2028\u2029]*")
    return re.fullmatch(pattern, s) is not None


def url_site_lang(u, domain="shop.example", partner="partner.example"):
    if u is None:
        return None, None
    d = domain
    for host in ("factory", "seller", "adcenter", "policy", "elady", "bbs", "open", "supplier"):
        if _m(f"http[s]?://{host}.{d}.*", u):
            return "www", ""
    if _m(f"http[s]?://m.{d}.*", u):
        return "wap", "en"
    for code in ("ru", "de", "es", "it", "pt", "fr", "tr"):
        if _m(f"http[s]?://m.{code}.{d}.*", u):
            return "wap", code
    for code in ("ru", "pt", "es", "fr", "de", "it", "tr"):
        if _m(f"http[s]?://{code}.{d}.*", u):
            return "www", code
    if _m(f"http[s]?://app.{d}.*", u):
        return "app", ""
    if _m(f".*{partner}.*", u):
        return "dhp", "en"
    return "www", "en"


def site_of(ev):
    t = ev["tags"].get("site")
    if t not in (None, ""):
        return t
    s = url_site_lang(ev["u"])[0]
    return s if s not in (None, "") else "www"


def lang_of(ev):
    t = ev["tags"].get("lang")
    if t not in (None, ""):
        return t
    s = url_site_lang(ev["u"])[1]
    return s if s not in (None, "") else "en"


def tag(ev, k):
    v = ev["tags"].get(k)
    return "" if v is None else v


def item_code(ev):
    """The clicked item of an event: only read when tag ``loc`` is there, which can hold the code itself."""
    t = ev["tags"]
    loc = t.get("loc")
    if loc is None:
        return ""
    if t.get("item_code") is not None:
        return t["item_code"]
    if loc.isascii() and loc.isdigit() and 7 <= len(loc) <= 12:
        return loc
    return t.get("itemcode") or ""


def count_by(rows, key, distinct=None):
    out = defaultdict(lambda: [0, set()])
    for r in rows:
        k = key(r)
        out[k][0] += 1
        if distinct is not None:
            d = distinct(r)
            if d is not None:
                out[k][1].add(d)
    return {k: (v[0], len(v[1])) for k, v in out.items()}


def web_sessions(events, gap=1_800_000):
    web = {"ods_log_rec_s", "ods_log_pageview", "ods_log_search_s", "ods_log_prod_expo", "ods_log_clickevent",
           "ods_log_subject_expo"}
    per = defaultdict(list)
    for e in events:
        if e["topic"] in web and e["vid"] not in (None, ""):
            per[e["vid"]].append(e)
    out = {}
    for vid, evs in per.items():
        evs.sort(key=lambda e: e["header_ts"])
        cur = None
        prev = None
        for e in evs:
            if prev is None or e["header_ts"] - prev >= gap:
                cur = [e["header_ts"], e["header_ts"], 0, 0, 0, 0]
                out[(vid, e["header_ts"])] = cur
            cur[1] = e["header_ts"]
            cur[2] += 1
            cur[3] += e["topic"] == "ods_log_pageview"
            cur[4] += e["topic"] == "ods_log_search_s"
            cur[5] += e["topic"] == "ods_log_clickevent"
            prev = e["header_ts"]
    return {k: tuple(v[1:]) for k, v in out.items()}
