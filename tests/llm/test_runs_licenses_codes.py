"""Word runs, license statements and vector codes against plain statements of what they compute."""

import math
import re

import numpy as np
import pytest

from rivulet.llm import license_search, periodic_runs, vector_codes


def plain_runs(words):
    """All maximal stretches with a period, by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(24, 3 * q) and not any(s <= i and i + length <= s + n and q % p == 0 for s, n, p in found):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_word_runs_equal_all_periods_tried():
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(150):
        parts = [np.tile(rng.integers(0, 3, rng.integers(1, 12)), rng.integers(1, 30)) for _ in range(rng.integers(0, 5))]
        texts.append(np.concatenate([*parts, rng.integers(0, 2, rng.integers(0, 20))]).astype(np.int64))
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    begin = np.cumsum([0] + [len(t) for t in texts])
    got = periodic_runs.word_runs(np.concatenate(texts), owner).tolist()
    want = [[begin[k] + s, n, q] for k, t in enumerate(texts) for s, n, q in plain_runs(t.tolist())]
    assert got == want and len(want) > 100


def test_runs_are_collapsed_to_their_first_period(spark, odd_docs, odd_rows):
    got = periodic_runs.find_runs(odd_docs).select("doc_id", "kept", "found.*").collect()
    want = []
    for i, t in odd_rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [(0, 30000, 1009)] if len(words) == 30000 else []  # the very long text goes round in circles
        want.append((i, True, len(words), runs, " ".join(words[:1009] if runs else words)))
    assert sorted(str((*r[:3], [tuple(x) for x in r.runs], r.collapsed)) for r in got) == sorted(map(str, want))
    docs = spark.createDataFrame([(1, "so " + "la di da " * 20 + "it ends"), (2, "x " * 24), (3, "x " * 23), (4, "a b\n" * 12)],
                                 "doc_id long, text string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_runs(docs, "f").select(
        "doc_id", "f.runs", "f.collapsed").collect()}
    assert got == {1: ([(1, 60, 3)], "so la di da it ends"), 2: ([(0, 24, 1)], "x"), 3: ([], " ".join("x" * 23)),
                   4: ([(0, 24, 2)], "a b")}
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_licenses_equal_every_block_compared(spark, odd_docs, odd_rows):
    notice = license_search.TEMPLATES[3][1]
    rows = [*odd_rows, (20, "Before it. " + notice + " After it."), (21, " ".join(notice.split()[6:])), (22, "MIT\nlicense, cc-BY"),
            (23, "word " * 500 + "Released under the MİT License"), (24, "Released, under THE mit license! " * 3),
            (25, "GNU General Public Kicense, GNU general. Public license"), (26, notice.replace(" ", "\n")), (26, None)]
    want = []
    for i, text in rows:
        words = license_words(text)
        places = [(k, label) for phrase, label in license_search.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        stated = set()
        for label, template in license_search.TEMPLATES:
            size, tokens = len(license_words(template)), set(license_words(template))
            width = 1 << math.ceil(math.log2(size))
            if any(10 * len(tokens & set(words[k:k + 2 * width])) >= 9 * len(tokens) for k in range(0, len(words), width)):
                stated.add(label)
        want.append((i, len(words), sorted(places), sorted(stated)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as share", "'x' as row")
    got = [(r.doc_id, r.n_words, sorted(map(tuple, r.places)), r.stated) for r in license_search.find_licenses(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert license_search.find_licenses(docs.limit(0)).collect() == []


def test_ball_search_finds_the_nearest_entries():
    rng = np.random.default_rng(8)
    for spread in (3, 40, 1000):  # few values make many ties and equal entries
        points, books = rng.integers(-spread, spread, (3000, 4)), rng.integers(-spread, spread, (2, 64, 4))
        codes = vector_codes.nearest_entries(points, books[0])
        new, error = vector_codes.reassigned(points, books[1], codes)
        distances = ((points[:, None] - books[1][None]) ** 2).sum(axis=2)
        assert (new == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


@pytest.mark.parametrize("size", [0, 5, 300])
def test_vector_codes_equal_plain_k_means(spark, size):
    rng = np.random.default_rng(size)
    rows = [(int(i), None if i % 7 == 0 else int(i % 3), rng.normal(size=32).round(1).tolist(), "x") for i in range(size)]
    odd = [(900, 1, None, "x"), (901, 1, [], "x"), (902, 1, [float("nan")] * 32, "x"), (903, 1, [None] * 32, "x"),
           (904, 1, [float("inf")] * 32, "x")]
    vectors = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, label int, embedding array<float>, code string")
    coded, books = vector_codes.encode(vectors)

    whole = sorted((i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, _, v, _ in rows + rows[:3])
    ids, parts = [i for i, _ in whole], np.array([v for _, v in whole], np.int64).reshape(-1, 16, 2)
    want_books = parts[:64].transpose(1, 0, 2).copy()
    nearest = lambda p: ((parts[:, p, None] - want_books[p][None]) ** 2).sum(axis=2)
    for _ in range(2 if size else 0):
        for p in range(16):
            codes = nearest(p).argmin(axis=1)
            for entry in np.unique(codes):
                some = parts[codes == entry, p]
                want_books[p, entry] = some.sum(axis=0) // len(some)
    want = sorted((i, bytes(int(nearest(p)[k].argmin()) for p in range(16)), sum(int(nearest(p)[k].min()) for p in range(16)))
                  for k, i in enumerate(ids))
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == want
    assert books.tolist() == want_books.tolist() or not size
