"""Sketches against exact counts, models against held-out labels, and page ranks against plain iteration."""

import os
import re
from collections import Counter, defaultdict

import brute
import pytest
from brute import item_code, tag

from rivulet.operators.tables import TABLES
from rivulet.plans import approx, quality, traffic
from rivulet.sources.archive import read_table


@pytest.fixture(scope="module")
def events(odd):
    return brute.good_events(odd)


def of(events, table):
    return [e for e in events if e["topic"] == TABLES[table].topic]


def test_tags_that_no_table_reads(spark, odd, events):
    read = {spec.topic: spec.consulted_tags | {"currentDate"} for spec in TABLES.values()}
    found = defaultdict(list)
    for e in events:
        for key in e["tags"].keys() - read[e["topic"]]:
            found[e["topic"], key].append(e["vid"])
    got = {(r.topic, r.tag): (r.events, r.visitors) for r in quality.unlisted_tags(spark, odd).collect()}
    assert got == {k: (len(v), len(set(v) - {None})) for k, v in found.items()} and got


def test_estimated_visitors_are_close(spark, sf001):
    exact = {(r.dt, r.site): (r.events, r.visitors) for r in traffic.daily_active_visitors(spark, sf001).collect()}
    got = {(r.dt, r.site): (r.events, r.visitors_estimate) for r in approx.approx_daily_visitors(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, (n, visitors) in exact.items():
        assert got[key][0] == n and abs(got[key][1] - visitors) <= 0.02 * visitors


def test_frequent_keywords_of_each_day(spark, odd, events):
    days = defaultdict(Counter)
    for e in of(events, "searches"):
        days[e["dt"]][" ".join(tag(e, "schkw").lower().split())] += 1
    got = {(r.dt, r.keyword): r.searches_estimate for r in approx.approx_top_keywords(spark, odd).collect()}
    for day, counts in days.items():
        del counts[""]
        total = sum(counts.values())
        assert {k for k, n in counts.items() if n >= 0.01 * total} <= {k for d, k in got if d == day}
    for (day, word), estimate in got.items():
        total = sum(days[day].values())
        assert days[day][word] >= 0.005 * total and abs(estimate - days[day][word]) <= 0.005 * total


def test_quantiles_of_time_on_page(spark, odd, events):
    values = defaultdict(list)
    for e in of(events, "page_views"):
        if re.fullmatch("[0-9]+", tag(e, "pagedur")):
            values[e["name"]].append(int(tag(e, "pagedur")))
    rows = {r.event: r for r in approx.approx_page_duration_quantiles(spark, odd).collect()}
    assert {k: r.n for k, r in rows.items()} == {k: len(v) for k, v in values.items()}
    for event, r in rows.items():
        own = values[event]
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, up_to = sum(v < value for v in own), sum(v <= value for v in own)
            slack = 0.01 * len(own) + 1
            assert value in own and below - slack <= share * len(own) <= up_to + slack


def area_under_curve(scored):
    """Share of pairs of a positive and a negative row that the score puts in order."""
    yes, no = [s for s, label in scored if label], [s for s, label in scored if not label]
    return sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))


def plain_page_rank(links, damping=0.85):
    """``links``: (source, target) -> weight."""
    nodes = {n for link in links for n in link}
    out = Counter()
    for (source, _), weight in links.items():
        out[source] += weight
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        loose = sum(r for n, r in rank.items() if not out[n])
        new = dict.fromkeys(nodes, (1 - damping + damping * loose) / len(nodes))
        for (source, target), weight in links.items():
            new[target] += damping * rank[source] * weight / out[source]
        rank = new
    return rank
