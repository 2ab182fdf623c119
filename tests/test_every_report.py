"""Every counting report and every table compared with plain-Python statements of what they hold."""

import datetime
import os
import re
from collections import Counter, defaultdict

import brute
import pytest
from brute import item_code, lang_of, site_of, tag

from rivulet.plans import  quality, search, traffic
from rivulet.plans.ingest import table_rows
from rivulet.sources import offsets
from rivulet.sources.archive import read_table
from test_writes import EXPECTED_COLUMNS

TOPICS = {"recommendations": "ods_log_rec_s", "page_views": "ods_log_pageview", "searches": "ods_log_search_s",
          "product_impressions": "ods_log_prod_expo", "clicks": "ods_log_clickevent",
          "subject_impressions": "ods_log_subject_expo", "app_actions": "ods_log_app", "app_devices": "ods_log_app_device",
          "app_events": "ods_log_app_events", "app_events_ios": "ods_log_app_events_ios"}
WEB = set(list(TOPICS.values())[:6])


@pytest.fixture(scope="module")
def events(odd):
    return brute.good_events(odd)


def of(events, table):
    return [e for e in events if e["topic"] == TOPICS[table]]


def grouped(rows, key, *measures):
    """A row for each key: the key and each measure of its rows."""
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return Counter((*k, *(m(v) for m in measures)) for k, v in groups.items())


def tags(*names):
    return lambda e: tuple(tag(e, n) for n in names)


def by_day(*names):
    return lambda e: (e["dt"], *tags(*names)(e))


def different(value, but=(None,)):
    return lambda rows: len({value(r) for r in rows} - set(but))


visitors = different(lambda e: e["vid"])
devices = different(lambda e: tag(e, "guid"), but=("",))
days = different(lambda e: e["dt"])


def host(e):
    found = re.search("://([^/?#:]*)", e["refurl"] or "", re.S)
    return found and re.sub("[A-Z]", lambda m: m[0].lower(), found[1])


def keyword(e):
    return " ".join(tag(e, "schkw").lower().split())


def sent_digits(name):
    def numbers(rows):
        return [int(tag(e, name)) for e in rows if re.fullmatch("[0-9]+", tag(e, name))]
    return numbers


def total(name):
    return lambda rows: sum(sent_digits(name)(rows)) if sent_digits(name)(rows) else None


def first_days(events):
    seen = defaultdict(set)
    for e in events:
        if e["topic"] in WEB and e["vid"]:
            seen[e["vid"]].add(e["dt"])
    return seen


def new_and_returning(events):
    rows = [(day, day == min(own)) for own in first_days(events).values() for day in own]
    return grouped(rows, lambda r: (r[0],), lambda v: sum(x for _, x in v), lambda v: sum(not x for _, x in v))


def cohorts(events):
    apart = lambda a, b: (datetime.date.fromisoformat(b) - datetime.date.fromisoformat(a)).days
    return grouped([(min(own), apart(min(own), day)) for own in first_days(events).values() for day in own], tuple, len)


def counted_by(impressions, shown, clicks, clicked):
    """Impressions, clicks and their ratio for each value that is not ''."""
    a, b = Counter(map(shown, impressions)), Counter(map(clicked, clicks))
    return Counter((k, a[k], b[k], b[k] / a[k] if a[k] else None) for k in (a.keys() | b.keys()) - {""})


def arms(events):
    clicked = {e["sid"] for e in of(events, "clicks")} - {None, ""}
    return grouped(of(events, "searches"), tags("abtest"), len, visitors, lambda v: sum(tag(e, "rsnum") == "0" for e in v),
                   lambda v: len({e["sid"] for e in v} & clicked))


def facets(events):
    names = [c for c in EXPECTED_COLUMNS["searches"].split() if c.startswith("ft_")]
    rows = [(e["dt"], n, tag(e, n) != "") for e in of(events, "searches") for n in names]
    return grouped(rows, lambda r: r[:2], len, lambda v: sum(x for _, _, x in v))


def top_products(events):
    out = Counter()
    for day in {e["dt"] for e in events}:
        shown = [e for e in of(events, "product_impressions") if e["dt"] == day and tag(e, "pid")]
        ranked = sorted(grouped(shown, tags("pid"), len, visitors), key=lambda r: (-r[1], r[0]))[:50]
        out.update((day, k, *r) for k, r in enumerate(ranked, 1))
    return out


def price_band(e):
    found = re.search("([0-9]+)(?:[.,]([0-9]+))?", tag(e, "price"))
    if not found:
        return ("unknown",)
    value = float(f"{found[1]}.{found[2] or 0}")
    return ("<10" if value < 10 else "10-50" if value < 50 else "50-200" if value < 200 else ">=200",)


def share_of_day(rows, key, count):
    """The rows of ``grouped`` and each one's share of the day's count."""
    whole = {day: count([e for e in rows if e["dt"] == day]) for day in {e["dt"] for e in rows}}
    return Counter((*r, r[2] / whole[r[0]]) for r in grouped(rows, key, count))


def sellers(events):
    rows = [e for e in of(events, "product_impressions") if tag(e, "supplierid")]
    products_of = {r[:2]: r[2] for r in grouped(rows, by_day("supplierid"), different(lambda e: tag(e, "pid"), but=("",)))}
    return Counter((day, s, n, products_of[day, s], share) for day, s, n, share in share_of_day(rows, by_day("supplierid"), len))


def subjects(events):
    clicked = {(e["vid"], e["pvid"]) for e in of(events, "clicks") if e["vid"] is not None}
    rows = [e for e in of(events, "subject_impressions") if e["pvid"]]
    hits = lambda v: sum((e["vid"], e["pvid"]) in clicked for e in v)
    return grouped(rows, tags("subjectid"), len, hits, lambda v: hits(v) / len(v))


def platforms(events):
    return [dict(e, platform=p) for t, p in (("app_events", "android"), ("app_events_ios", "ios")) for e in of(events, t)]


def on_platform(*names):
    return lambda e: (e["dt"], e["platform"], *tags(*names)(e))


def screens(events):
    average = lambda v: total("duration")(v) and total("duration")(v) / len(sent_digits("duration")(v))
    return grouped([e for e in of(events, "app_events") if tag(e, "pageid")], tags("pageid"), len,
                   lambda v: len(sent_digits("duration")(v)), total("duration"), average)


def skew(e):
    gap = None if e["vt"] is None else abs(e["vt"] - e["header_ts"])
    limits = ((60_000, "<1m"), (3_600_000, "<1h"), (86_400_000, "<1d"))
    return (e["topic"], "null" if gap is None else next((n for most, n in limits if gap < most), ">=1d"))


def visits_of(events):
    """The web events of each session, in order."""
    own = defaultdict(list)
    for e in events:
        if e["topic"] in WEB and e["vid"]:
            own[e["vid"]].append(e)
    for visits in own.values():
        visits.sort(key=lambda e: e["header_ts"])
        cuts = [k for k, e in enumerate(visits) if not k or e["header_ts"] - visits[k - 1]["header_ts"] >= 1_800_000]
        for a, b in zip(cuts, [*cuts[1:], len(visits)]):
            yield visits[a:b]


def views_in_order(visit):
    return sorted(of(visit, "page_views"), key=lambda e: (e["header_ts"], e["partition"], e["offset"]))


def landings(events):
    rows = []
    for visit in visits_of(events):
        views = views_in_order(visit)
        day = datetime.date(1970, 1, 1) + datetime.timedelta(milliseconds=visit[0]["header_ts"])
        rows.append((day.isoformat(), tag(views[0], "pt") if views else None, len(visit) == 1))
    return grouped(rows, lambda r: r[:2], len, lambda v: sum(x for _, _, x in v))


def checkouts(events):
    visits = [v for v in map(views_in_order, visits_of(events)) if v]
    later = lambda v: sum(e["name"] == "Checkout_U0001" for e in v[1:])
    return grouped(visits, lambda v: (host(v[0]), tag(v[0], "pt")), len, lambda g: sum(later(v) > 0 for v in g),
                   lambda g: sum(map(later, g)))


def device_clusters(events):
    groups = []
    for e in of(events, "app_devices"):
        ids = {(k, tag(e, k)) for k in ("guid", "imei", "mac", "udid", "advertid")} - {(k, "") for k in ("guid", "imei", "mac", "udid", "advertid")}
        linked = [g for g in groups if g & ids]
        groups = [g for g in groups if not g & ids] + [ids.union(*linked)]
    named = [sorted(v for k, v in g if k == "guid") for g in groups]
    return Counter((guid, g[0], len(g)) for g in named for guid in g)


def profiles_of(events):
    place = lambda e: (e["header_ts"], e["topic"], e["partition"], e["offset"])
    latest = lambda name, but: lambda v: max(((place(e), e[name]) for e in v if e[name] not in but), default=(None, None))[1]
    return grouped([e for e in events if e["vid"]], lambda e: (e["vid"],), lambda v: min(e["header_ts"] for e in v),
                   lambda v: max(e["header_ts"] for e in v), len, latest("usrid", (None, "")), latest("cou", (None,)))


def test_bot_traffic_share(spark, odd, events):
    verdict = {r.vid: r.is_bot for r in read_table(spark, odd, "visitor_labels").collect()}
    kinds = [lambda v, k=k: sum(verdict.get(e["vid"]) is k for e in v) for k in (True, False, None)]
    assert Counter(map(tuple, traffic.bot_traffic_share(spark, odd).collect())) == grouped(events, lambda e: (e["dt"],), *kinds)


def test_duplicate_payloads(spark, odd):
    copies = Counter((m["topic"], m["key"], m["value"]) for m in brute.unique_positions(brute.load_messages(odd)) if m["value"] is not None)
    want = grouped([(k[0], n) for k, n in copies.items() if n > 1], lambda r: r[:1], len, lambda v: sum(n - 1 for _, n in v))
    assert Counter(map(tuple, quality.duplicate_payloads(spark, odd).collect())) == want and want


def test_sample_is_a_hundredth_and_repeats(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    place = lambda rows: sorted((r.topic, r.partition, r.offset) for r in rows)
    sample = place(quality.sample_messages_by_topic(spark, data_dir).collect())
    assert sample == place(quality.sample_messages_by_topic(spark, data_dir).collect()) and len(set(sample)) == len(sample)
    sizes, kept = Counter(m["topic"] for m in brute.unique_positions(brute.load_messages(data_dir))), Counter(t for t, _, _ in sample)
    assert all(abs(kept[t] - n / 100) <= 4 * (0.0099 * n) ** 0.5 + 1 for t, n in sizes.items())


def test_consumer_lag(spark, odd):
    committed = {}
    for r in read_table(spark, odd, "offset_ledger").collect():
        key = (r.group_id, r.topic, r.partition)
        committed[key] = max(r.next_offset, committed.get(key, 0))
    want = set()
    for r in read_table(spark, odd, "log_ends").collect():
        for group in {g for g, _, _ in committed}:
            at = committed.get((group, r.topic, r.partition))
            want.add((group, r.topic, r.partition, r.end_offset, at, None if at is None else r.end_offset - at))
    assert set(map(tuple, offsets.consumer_lag(spark, odd).collect())) == want


APP_FIELDS = {"app_actions": "name vid usrid vt cou ua f ulevel aid", "app_devices": "name vt", "app_events": "name vt",
              "app_events_ios": "name vt vid usrid sid ip ua aid"}
WEB_FIELDS = "name id vid usrid sid vt ip ua f d refurl refpvid pvid ulevel aid u cou"


@pytest.mark.parametrize("table", [t for t in TOPICS if t != "clicks"])
def test_table_values(spark, odd, events, table):
    fields = APP_FIELDS.get(table, WEB_FIELDS).split()
    derived = {"dt": lambda e: e["dt"], "event": lambda e: e["name"]}
    if table not in APP_FIELDS:
        derived |= {"site": site_of, "lang": lang_of}
    columns = EXPECTED_COLUMNS[table].split()
    value = lambda e, c: derived[c](e) if c in derived else e[c] if c in fields else tag(e, c)
    want = Counter(tuple(value(e, c) for c in columns) for e in of(events, table))
    assert Counter(map(tuple, table_rows(spark, odd, table).select(*columns).collect())) == want and want
