"""URL classification and tracking-id extraction, as JVM column expressions.

Site and language come from an ordered list of host rules; the first rule
that matches the *whole* URL wins.  A host rule is ``http[s]?://<host>.*``
matched case-sensitively, with the dots of the host left unescaped and no
boundary after the host, so look-alike hosts such as ``mx<domain>`` or
``m.<domain>.other.test`` match too.  That looseness is part of the
classification the tables have always carried, so it is kept.

All patterns are literals, so Spark compiles each once per task.  Patterns
are wrapped in ``\\A(?:...)\\z`` because Spark's ``rlike`` searches, while the
rules describe a whole-string match (``$`` would also accept a trailing line
break).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DOMAIN = "shop.example"
DEFAULT_PARTNER = "partner.example"

# Sub-domains that are back-office or partner portals: site 'www', no language.
PORTAL_HOSTS = ("factory", "seller", "adcenter", "policy", "elady", "bbs", "open", "supplier")
# Language sub-domains of the mobile site, in rule order: m.<code>.<domain>.
MOBILE_LANGS = ("ru", "de", "es", "it", "pt", "fr", "tr")
# Language sub-domains of the desktop site, in rule order: <code>.<domain>.
DESKTOP_LANGS = ("ru", "pt", "es", "fr", "de", "it", "tr")

# Rule numbers returned by ``host_rule``.
RULE_PORTAL, RULE_MOBILE, RULE_MOBILE_LANG, RULE_DESKTOP_LANG, RULE_APP, RULE_PARTNER, RULE_OTHER = range(1, 8)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole(pattern: str) -> str:
    """Anchor a Java regex so that ``rlike``/``regexp_extract`` match the whole string."""
    return r"\A(?:" + pattern + r")\z"


def _host(host: str) -> str:
    return "http[s]?://" + host + ".*"


def host_patterns(domain: str = DEFAULT_DOMAIN, partner: str = DEFAULT_PARTNER) -> list[tuple[int, str]]:
    """The ordered (rule number, anchored pattern) list for a site domain and partner domain."""
    return [
        (RULE_PORTAL, whole(_host("(?:" + "|".join(PORTAL_HOSTS) + ")." + domain))),
        (RULE_MOBILE, whole(_host("m." + domain))),
        (RULE_MOBILE_LANG, whole(_host("m.(" + "|".join(MOBILE_LANGS) + ")." + domain))),
        (RULE_DESKTOP_LANG, whole(_host("(" + "|".join(DESKTOP_LANGS) + ")." + domain))),
        (RULE_APP, whole(_host("app." + domain))),
        (RULE_PARTNER, whole(".*" + partner + ".*")),
    ]


def host_rule(url: Column | str, domain: str = DEFAULT_DOMAIN, partner: str = DEFAULT_PARTNER) -> Column:
    """Number of the first host rule the URL matches; null for a null URL."""
    url = _col(url)
    expr = F.when(url.isNull(), F.lit(None).cast("int"))
    for number, pattern in host_patterns(domain, partner):
        expr = expr.when(url.rlike(pattern), F.lit(number))
    return expr.otherwise(F.lit(RULE_OTHER))


def site_from_url(url: Column | str, domain: str = DEFAULT_DOMAIN, partner: str = DEFAULT_PARTNER) -> Column:
    """Site class of a URL: 'www', 'wap', 'app' or 'dhp' (partner); null for null."""
    rule = host_rule(url, domain, partner)
    return (
        F.when(rule.isin(RULE_MOBILE, RULE_MOBILE_LANG), F.lit("wap"))
        .when(rule == RULE_APP, F.lit("app"))
        .when(rule == RULE_PARTNER, F.lit("dhp"))
        .when(rule.isNotNull(), F.lit("www"))
    )


def lang_from_url(url: Column | str, domain: str = DEFAULT_DOMAIN, partner: str = DEFAULT_PARTNER) -> Column:
    """Language of a URL: a sub-domain code, 'en', or '' for portals and the app; null for null."""
    url = _col(url)
    rule = host_rule(url, domain, partner)
    patterns = dict(host_patterns(domain, partner))
    return (
        F.when(rule.isin(RULE_PORTAL, RULE_APP), F.lit(""))
        .when(rule == RULE_MOBILE_LANG, F.regexp_extract(url, patterns[RULE_MOBILE_LANG], 1))
        .when(rule == RULE_DESKTOP_LANG, F.regexp_extract(url, patterns[RULE_DESKTOP_LANG], 1))
        .when(rule.isNotNull(), F.lit("en"))
    )


def resolve(tag_value: Column, from_url: Column, default: str) -> Column:
    """A tag unless null or '', else the URL-derived value unless null or '', else the default."""
    return F.coalesce(F.nullif(tag_value, F.lit("")), F.nullif(from_url, F.lit("")), F.lit(default))


def resolve_site(tags: Column | str, url: Column | str, domain: str = DEFAULT_DOMAIN,
                 partner: str = DEFAULT_PARTNER) -> Column:
    """Site of an event: tag ``site``, else the URL's site class, else 'www'."""
    return resolve(_col(tags)["site"], site_from_url(url, domain, partner), "www")


def resolve_lang(tags: Column | str, url: Column | str, domain: str = DEFAULT_DOMAIN,
                 partner: str = DEFAULT_PARTNER) -> Column:
    """Language of an event: tag ``lang``, else the URL's language, else 'en'."""
    return resolve(_col(tags)["lang"], lang_from_url(url, domain, partner), "en")


# Tracking codes: a pipe, two colon-separated parts, then 'r' and 6-12 digits.
TRACKING_CODE = r".*\|.*:.*:(r\d{6,12}).*"
# A pipe directly followed by a digit, '{', '}' or ','.
PIPE_TOKEN = r".*\|[\d{},].*"
# Digits after the last pipe (greedy prefix).
DIGITS_AFTER_LAST_PIPE = r".*\|(\d*).*"


def extract_full_match(value: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` when the whole value matches ``pattern``, else ''; '' for null."""
    return F.coalesce(F.regexp_extract(_col(value), whole(pattern), group), F.lit(""))


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def tracking_id(type_token: Column | str, url: Column | str, uuid: Column | str) -> Column:
    """Tracking id of a page view, from its type token, its URL or its uuid.

    The upper-case escape ``%7C`` reads as a pipe.  First rule wins:
    a pipe followed by a digit/brace/comma in the token gives the digits after
    the token's last pipe; else a tracking code in the token; else one in the
    URL; else the uuid; else ''.
    """
    token_raw, url_raw, uuid = _col(type_token), _col(url), _col(uuid)
    token = F.replace(token_raw, F.lit("%7C"), F.lit("|"))
    link = F.replace(url_raw, F.lit("%7C"), F.lit("|"))
    return (
        F.when(_non_empty(token_raw) & token.rlike(whole(PIPE_TOKEN)),
               F.regexp_extract(token, whole(DIGITS_AFTER_LAST_PIPE), 1))
        .when(_non_empty(token_raw) & token.rlike(whole(TRACKING_CODE)),
              F.regexp_extract(token, whole(TRACKING_CODE), 1))
        .when(_non_empty(url_raw) & link.rlike(whole(TRACKING_CODE)),
              F.regexp_extract(link, whole(TRACKING_CODE), 1))
        .when(_non_empty(uuid), uuid)
        .otherwise(F.lit(""))
    )


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a URL with '://': text up to '/', '?', '#', ':' or the end; else null."""
    url = _col(url)
    host = F.regexp_extract(url, r"://([^/?#:]*)", 1)
    return F.when(F.instr(url, "://") > 0, _ascii_lower(host))


def page_key(url: Column | str) -> Column:
    """Page identity of a URL with '://': text after it up to '?', '#' or the end, lower-cased."""
    url = _col(url)
    rest = F.regexp_extract(url, r"://([^?#]*)", 1)
    return F.when(F.instr(url, "://") > 0, _ascii_lower(rest))


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
