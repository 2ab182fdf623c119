"""More reports compared with plain-Python statements of their definitions."""

import re
from collections import Counter, defaultdict

import pytest

import brute
from rivulet.plans import ingest, quality, search
from rivulet.sources.archive import read_messages, read_table

SPACE = re.compile("[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute.good_events(data_dir)


def test_top_search_keywords(spark, case):
    data_dir, events = case
    per_day = defaultdict(lambda: defaultdict(lambda: [0, set()]))
    for e in events:
        if e["topic"] != "ods_log_search_s":
            continue
        kw = SPACE.sub(" ", brute.tag(e, "schkw").lower()).strip(" ")
        if kw:
            c = per_day[e["dt"]][kw]
            c[0] += 1
            if e["vid"] is not None:
                c[1].add(e["vid"])
    want = {}
    for dt, kws in per_day.items():
        ranked = sorted(kws.items(), key=lambda kv: (-kv[1][0], kv[0]))[:100]
        for i, (kw, (n, v)) in enumerate(ranked, 1):
            want[(dt, i)] = (kw, n, len(v))
    got = {(r.dt, r.rank): (r.keyword, r.searches, r.visitors) for r in search.top_search_keywords(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("block", [3, 100_000])
def test_quarantine_trend(spark, odd, block):
    times = defaultdict(dict)
    for r in read_table(spark, odd, "offset_times").selectExpr(
            "topic", "partition", "offset", "date_format(appended_at, 'yyyy-MM-dd') as dt").collect():
        times[r.topic, r.partition][r.offset] = r.dt
    reasons = {(r.topic, r.partition, r.offset): r.reason for r in ingest.quarantine_bad_messages(spark, odd).collect()}
    total, bad = Counter(), Counter()
    for position in map(tuple, read_messages(spark, odd).select("topic", "partition", "offset").distinct().collect()):
        topic, partition, offset = position
        known = [o for o in times[topic, partition] if o <= offset]
        dt = times[topic, partition][max(known)] if known else None
        total[topic, dt] += 1
        bad[topic, dt, reasons.get(position)] += 1
    want = {(t, d, r): (n, bad[t, d, r], bad[t, d, r] / n) for (t, d), n in total.items()
            for r in ("null_value", "envelope", "timestamp", "body")}
    got = {(r.topic, r.dt, r.reason): (r.messages, r.quarantined, r.share)
           for r in quality.quarantine_trend(spark, odd, block).collect()}
    assert got == want
