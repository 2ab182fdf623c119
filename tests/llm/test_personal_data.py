"""Personal data by format against plain regular expressions, and identifiers that long chains of patterns reach."""

import hashlib
import re

from rivulet.llm import contextual_pii

FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in found.split("."))
            or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15)


def test_formats_equal_plain_expressions(spark, odd_docs, odd_rows):
    # Made-up addresses and numbers, some of them deliberately malformed.
    texts = ["𝔘 mail a.b+c@x-y.example.org, or @nobody, a@b, c@d..e and z@q.r.", "1.2.3.4 256.1.1.1 1.2.3.4.5 010.0.0.255",
             "4111 1111 1111 1111 and 4111-1111-1111-1112; 12 34", "+1 (555) 010-9999, +12, +44 20.7946.0958 x +1", "@" * 50,
             "+1 555 010 99 99 4111111111111111 me@example.org"]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(
        [(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    want = []
    for i, text in [*odd_rows, *((100 + k, t) for k, t in enumerate(texts))]:
        spans = {kind: [m.span() for m in re.finditer(regex, text or "") if valid(kind, m[0])] for kind, regex in FORMATS.items()}
        listed = ",".join(f"{kind}:{a}:{b}" for kind in FORMATS for a, b in spans[kind])
        want.append((i, *map(len, spans.values()), hashlib.sha256(listed.encode()).hexdigest()))
    got = contextual_pii.report(docs).drop("spans").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_identifiers_far_from_any_format_are_found(spark):
    # Made-up identifiers: each pattern shares two with the pattern before it, and needs them to be trusted.
    mails = [f"person{k}@example.org" for k in range(8)]
    codes = [f"QX-{k}7731-{k}" for k in range(14)]
    values = [mails + codes[:2]] + [mails[:6] + codes[2 * k - 2:2 * k + 2] for k in range(1, 6)]
    long_word = "incomprehensibilities" * 2
    rows = [(100 * k + n, f"the {long_word}{"abcdef"[k]} reference {v} was noted") for k, own in enumerate(values) for n, v in enumerate(own)]
    rows += [(900, "another reference ZZ99-1234 was noted")]
    found = contextual_pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {s.found for r in found for s in r.identifier} == set(codes[:12])
