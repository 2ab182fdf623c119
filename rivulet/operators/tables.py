"""The ten event tables, declared as data.

A :class:`TableSpec` lists a table's columns in order, each with the rule
that fills it.  The same list yields the projection (``select``) and the
declared schema, so the two cannot drift apart.  Rules:

``field``   an event field passed through, nulls kept
``tag``     the tag of the column's name; '' when absent or null
``site``    tag ``site``, else the URL's site class, else 'www'
``lang``    tag ``lang``, else the URL's language, else 'en'
``guard``   a guarded tag (see :func:`rivulet.functions.tags.guarded_tag`)
``item``    the clicked item code (see :func:`rivulet.functions.tags.item_code`)
``flag``    true when a tag is neither null nor ''
``const``   a constant string
``day``     the ingest day (partition column ``dt``)
``event``   the event code, as a second partition column

The topic alone decides the table; an event's ``name`` is never used to
filter, so a stray event code still lands in its topic's table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import tags as tagfn
from rivulet.functions import urls

_FIELD_TYPES = {"id": T.IntegerType(), "vt": T.LongType(), "ip": T.LongType()}

WEB_FIELDS = ["name", "id", "vid", "usrid", "sid", "vt", "ip", "ua", "f", "d", "refurl", "ulevel", "aid", "u", "cou"]
WEB_FIELDS_WITH_PAGE_IDS = [
    "name", "id", "vid", "usrid", "sid", "vt", "ip", "ua", "f", "d", "refurl", "refpvid", "pvid",
    "ulevel", "aid", "u", "cou",
]


@dataclass(frozen=True)
class Column_:
    name: str
    rule: str
    args: tuple = ()

    @property
    def data_type(self) -> T.DataType:
        if self.rule == "field":
            return _FIELD_TYPES.get(self.args[0] if self.args else self.name, T.StringType())
        if self.rule == "flag":
            return T.BooleanType()
        return T.StringType()


def _fields(names):
    return [Column_(n, "field") for n in names]


def _tags(names):
    return [Column_(n, "tag") for n in names]


@dataclass(frozen=True)
class TableSpec:
    name: str
    topic: str
    columns: list = field(default_factory=list)
    partition_columns: tuple = ("dt",)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type) for c in self.columns])

    @property
    def tag_columns(self) -> list[str]:
        """Columns filled from the tag of the same name."""
        return [c.name for c in self.columns if c.rule == "tag"]

    @property
    def consulted_tags(self) -> set[str]:
        """Every tag key the table reads, guards and fall-backs included."""
        keys = set(self.tag_columns)
        for c in self.columns:
            if c.rule in ("site", "lang"):
                keys.add(c.rule)
            elif c.rule == "guard":
                keys.update(c.args)
            elif c.rule == "item":
                keys.update(("loc", "item_code", "itemcode"))
            elif c.rule == "flag":
                keys.add(c.args[0])
        return keys


def _expr(col: Column_, domain: str, partner: str) -> Column:
    t = F.col("tags")
    if col.rule == "field":
        return F.col(col.args[0] if col.args else col.name)
    if col.rule == "tag":
        return tagfn.tag(t, col.args[0] if col.args else col.name)
    if col.rule == "site":
        return urls.resolve_site(t, F.col("u"), domain, partner)
    if col.rule == "lang":
        return urls.resolve_lang(t, F.col("u"), domain, partner)
    if col.rule == "guard":
        return tagfn.guarded_tag(t, *col.args)
    if col.rule == "item":
        return tagfn.item_code(t)
    if col.rule == "flag":
        return tagfn.non_empty(t[col.args[0]])
    if col.rule == "const":
        return F.lit(col.args[0])
    if col.rule == "day":
        return F.col("dt")
    if col.rule == "event":
        return F.col("name")
    raise ValueError(f"unknown column rule {col.rule!r}")


def project(events: DataFrame, spec: TableSpec, keep: list[str] | tuple = (),
            domain: str = urls.DEFAULT_DOMAIN, partner: str = urls.DEFAULT_PARTNER) -> DataFrame:
    """Project decoded events onto a table's columns, in declared order.

    ``keep`` lists extra input columns (e.g. the message position) to carry
    in front of the table's columns.
    """
    cols = [F.col(k) for k in keep]
    cols += [_expr(c, domain, partner).cast(c.data_type).alias(c.name) for c in spec.columns]
    return events.select(*cols)


SITE, LANG, DAY = Column_("site", "site"), Column_("lang", "lang"), Column_("dt", "day")

RECOMMENDATIONS = TableSpec(
    "recommendations", "ods_log_rec_s",
    _fields(WEB_FIELDS) + _tags(["uuid", "cid"]) + [SITE, LANG]
    + _tags(["operation_system", "browser_version", "imploc", "browser", "pic", "algo", "cytpe"]) + [DAY],
)

PAGE_VIEWS = TableSpec(
    "page_views", "ods_log_pageview",
    _fields(WEB_FIELDS)
    + _tags(["uuid", "pt", "lpid", "activity", "supplierid", "pic", "pos", "clkloc", "type", "cid", "catepubid",
             "picl", "pril", "pnl", "spcst", "wdc", "rnl", "ttp", "imploc"])
    + [SITE, LANG]
    + _tags(["ordlang", "operation_system", "version", "lastvisittime", "pvn", "vnum", "pagedur", "session",
             "subpt"])
    + [DAY, Column_("event", "event")],
    ("dt", "event"),
)

SEARCHES = TableSpec(
    "searches", "ods_log_search_s",
    _fields(WEB_FIELDS)
    + _tags(["uuid", "schkw", "schtype", "dcid", "cid", "recomdcids", "cids", "ass", "sorttype", "rsnum", "pagenum",
             "page", "itemnum", "relsch", "ft_vipdiscount", "ft_customerreview", "ft_minprice", "ft_maxprice"])
    + [SITE, LANG]
    + _tags(["ordlang", "operation_system"])
    + [Column_("search_keywords_md5", "const", ("",))]
    + _tags(["abtest", "ft_dispro", "ft_ispromotion", "ft_oneday", "ft_sevenreturn", "ft_wholesaleonly",
             "ft_minorder", "ft_freeshipping", "ft_selleronline", "ft_descpledge", "gallery", "ft_shipall",
             "ft_shipmethodnote", "ft_shipcountry", "ft_shipCountryName", "totalPro", "crumbs", "ft_singleonly",
             "algo", "ft_sponsor"])
    + [DAY],
)

PRODUCT_IMPRESSIONS = TableSpec(
    "product_impressions", "ods_log_prod_expo",
    _fields(WEB_FIELDS)
    + _tags(["uuid", "pid", "pic", "dispcid", "pname", "ptype", "pos", "price", "page", "imploc", "plink",
             "supplierid", "sname", "cid", "schtype", "schkw"])
    + [SITE, LANG]
    + _tags(["ordlang", "operation_system", "psum", "feedback", "qs", "slink", "proctime", "minorder", "ifspring",
             "iffreeship", "ifstock", "iffac", "ifcou", "ifdp", "if48h", "ifgold", "ifban", "online", "msge", "bpic",
             "prozone", "pubcid", "srs", "adgroup_id", "campaign_id"])
    + [DAY],
)

CLICKS = TableSpec(
    "clicks", "ods_log_clickevent",
    _fields(["name", "id", "vid", "usrid"])
    + [Column_("has_usrid", "flag", ("usrid",))]
    + _fields(["sid", "vt", "ip", "ua", "f", "d", "refurl", "refpvid", "pvid", "ulevel", "aid", "u", "cou"])
    + [SITE, LANG,
       Column_("page_type", "guard", ("pt", "page_type")),
       Column_("location", "guard", ("loc", "location"))]
    + _tags(["position", "attach", "deviceid", "activityid"])
    + [Column_("item_code", "item"),
       Column_("lastvt", "guard", ("lastvisittime", "lastvt"))]
    + _tags(["pvn", "vnum", "pagedur"])
    + [Column_("sessionid", "guard", ("session", "sessionid")), DAY],
)

SUBJECT_IMPRESSIONS = TableSpec(
    "subject_impressions", "ods_log_subject_expo",
    _fields(WEB_FIELDS_WITH_PAGE_IDS) + [SITE, LANG]
    + _tags(["uuid", "pos", "subjectid", "subjecttype", "subjectextend", "subjecturl", "subjectname",
             "subjecttitle", "subjectsubtitle"])
    + [DAY],
)

APP_ACTIONS = TableSpec(
    "app_actions", "ods_log_app",
    _fields(["name", "vid", "usrid", "vt", "cou", "ua", "f", "ulevel", "aid"])
    + _tags(["position", "loc", "screen", "clientid", "categoryid", "itemcode", "field13", "field14", "field15"])
    + [DAY],
)

APP_DEVICES = TableSpec(
    "app_devices", "ods_log_app_device",
    _fields(["name"]) + _tags(["sessionid"]) + _fields(["vt"])
    + _tags(["site", "appid", "appver", "channel", "sdkver", "userid", "guid", "imei", "module", "screen", "density",
             "mac", "udid", "advertid", "vendorid", "ismobile", "isp", "ip", "nettype", "netstatus", "sim", "tel",
             "longitude", "latitude", "locprov", "platform", "os", "iscrack", "ln", "timezone", "requesttime"])
    + [DAY],
)

APP_EVENTS = TableSpec(
    "app_events", "ods_log_app_events",
    _fields(["name", "vt"])
    + _tags(["imei", "guid", "site", "currevent", "isfirst", "eventtime", "duration", "defineid", "pageid",
             "prepageid", "sessionid", "userid", "eventid", "pagedur", "moduleid", "modulecnt", "firstvt", "lastvt",
             "tpvn", "svum", "tclk", "sclk", "activityid", "pushid", "d1coce", "itemcode", "ptype", "coupon", "rfxno",
             "cid", "schkw", "f", "lang"])
    + [DAY],
)

APP_EVENTS_IOS = TableSpec(
    "app_events_ios", "ods_log_app_events_ios",
    _fields(["name", "vt", "vid", "usrid", "sid", "ip", "ua", "aid"])
    + _tags(["u", "refurl", "platform", "an", "site", "lang", "eventtime", "dur", "defineid", "eventname", "firstvt",
             "lastvt", "tpvn", "svum", "tclk", "sclk", "appver", "activityid", "pushid", "d1coce", "itemcode", "ptype",
             "coupon", "rfxno", "cid", "schkw", "f"])
    + [DAY],
)

TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        RECOMMENDATIONS, PAGE_VIEWS, SEARCHES, PRODUCT_IMPRESSIONS, CLICKS, SUBJECT_IMPRESSIONS,
        APP_ACTIONS, APP_DEVICES, APP_EVENTS, APP_EVENTS_IOS,
    )
}

WEB_TABLES = ("recommendations", "page_views", "searches", "product_impressions", "clicks", "subject_impressions")
WEB_TOPICS = tuple(TABLES[t].topic for t in WEB_TABLES)


def spec_for_topic(topic: str) -> TableSpec:
    for spec in TABLES.values():
        if spec.topic == topic:
            return spec
    raise KeyError(topic)
