"""The corpus operators against plain statements of what they compute, on odd rows and empty tables."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import (
    contextual_pii, jaccard_join, line_rules, neighbours, packing, piece_codec, quality_model, rans, repeated_passages,
    suffixes, token_counts, token_files,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_row(rows):
    return Counter(map(tuple, rows))


def test_line_rules(odd_docs, odd_rows):
    got = line_rules.judge(odd_docs).select("doc_id", "n_words", "word_chars", "n_repeat_words", "kept").collect()
    want = []
    for i, text in odd_rows:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want.append((i, len(words), sum(map(len, words)), len(repeated), not failed))
    assert by_row(got) == by_row(want)


def test_failing_lines_go_and_can_reject_a_document(spark):
    good = "This line has enough ordinary words to be kept, and it ends as a sentence should do in any text at all."
    menu = "Home | News | Sport | Weather | Shop | Contact"
    docs = spark.createDataFrame([(1, f"{good}\n{menu}"), (2, "\n".join([good, *[menu + str(k) for k in range(9)]]))],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.clean_text, r.kept) for r in line_rules.judge(docs).collect()}
    assert got == {1: (good, True), 2: (good, False)}


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def linked_rows(rows):
    """Components of rows by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    label = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 75 * len(x | y):
                label = [label[b] if c == label[a] else c for c in label]
    return by_row((i, len(x), min((j for (j, _), c in zip(sets, label) if c == label[k] and j is not None), default=None))
                  for k, (i, x) in enumerate(sets))


def test_near_duplicates(odd_docs, odd_rows):
    assert by_row(jaccard_join.near_duplicates(odd_docs).collect()) == linked_rows(odd_rows)


def test_chains_of_shared_passages_are_broken_up(spark, monkeypatch):
    """Each text shares half of its words with the next; some have near copies, one of them more than fill a block."""
    half = [" ".join(f"w{k}x{j}" for j in range(20)) for k in range(41)]
    texts = [f"{half[k]} {half[k + 1]}" for k in range(40)]
    texts += [t + " more" for t in texts[::3]] + [f"{texts[7]} end{k}" for k in range(9)]
    rows = list(enumerate(texts))
    sizes = []
    deal = jaccard_join.broken_up

    def watched(groups, postings, block):
        found = deal(groups, postings, block)
        sizes.extend(max(r["count"] for r in g.groupBy("root").count().collect()) for g in (groups, found))
        return found

    monkeypatch.setattr(jaccard_join, "broken_up", watched)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert by_row(jaccard_join.near_duplicates(docs, block=4).collect()) == linked_rows(rows)
    assert sizes[0] > 8 * 4 > sizes[1]


def test_rare_shared_passages_make_no_candidate_groups(spark, monkeypatch):
    """Made-up texts that each share half of their words with the next are a chain, but only near copies are linked."""
    half = [" ".join(f"w{k}x{j}" for j in range(20)) for k in range(61)]
    texts = [f"{half[k]} {half[k + 1]}" for k in range(60)]
    rows = list(enumerate([*texts, *(t + " more" for t in texts[::3])]))
    grouped = []
    deal = jaccard_join.broken_up

    def watched(groups, postings, block):
        grouped.append(groups.count())
        return deal(groups, postings, block)

    monkeypatch.setattr(jaccard_join, "broken_up", watched)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert by_row(jaccard_join.near_duplicates(docs).collect()) == linked_rows(rows)
    assert grouped == [0]


def test_component_search_finds_chains():
    base = np.arange(200, dtype=np.uint64)
    sets = [np.sort(np.append(base[k * 12:], np.arange(1000, 1000 + k * 12, dtype=np.uint64))) for k in range(12)]
    assert jaccard_join.components([*sets, np.arange(5000, 5100, dtype=np.uint64)]).tolist() == [0] * 12 + [12]


def test_a_passage_search_takes_little_memory():
    """Made-up letters, of which the last part repeats the first."""
    text = np.random.default_rng(8).integers(97, 123, 3 << 20, dtype=np.uint8)
    text[-1000:] = text[:1000]
    tracemalloc.start()
    try:
        assert repeated_passages.repeated_ranges([text.tobytes()], 400) == [[(0, 1000), (len(text) - 1000, len(text))]]
        assert tracemalloc.get_traced_memory()[1] < 50 * len(text)
    finally:
        tracemalloc.stop()


def test_hashes_do_not_depend_on_the_place_in_a_long_text():
    text = np.random.default_rng(8).integers(0, 256, (1 << 21) + 5, dtype=np.uint8)
    found = repeated_passages.window_hashes(text, 400)
    assert len(found) == len(text) - 399
    for at in (0, (1 << 20) - 400, (1 << 20) - 399, 1 << 20, len(found) - 1):
        assert repeated_passages.window_hashes(text[at:at + 400], 400)[0] == found[at]


def test_suffixes_are_sorted():
    rng = np.random.default_rng(3)
    for size, letters in [(1, 2), (2, 1), (60, 2), (300, 1), (500, 3), (500, 256)] * 5:
        text = rng.integers(0, letters, size).astype(np.uint8)
        raw = text.tobytes()
        assert suffixes.suffix_array(text, size).tolist() == sorted(range(size), key=lambda k: raw[k:])


def test_repeated_passages(spark, odd_docs, odd_rows):
    passage = "".join(chr(97 + k * k % 23) for k in range(450))
    rows = [*odd_rows, (20, "é" + passage + "x"), (21, "start " + passage), (22, "ab" * 300), (23, passage[:399])]
    texts = [(i, (t or "").encode()) for i, t in rows]
    starts = Counter(t[k:k + 400] for _, t in texts for k in range(len(t) - 399))
    want = []
    for i, t in texts:
        gone = {j for k in range(len(t) - 399) if starts[t[k:k + 400]] > 1 for j in range(k, k + 400)}
        want.append((i, hashlib.sha256(bytes(b for j, b in enumerate(t) if j not in gone)).hexdigest()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit(1))
    got = repeated_passages.without_repeats(docs).select("doc_id", F.sha2("kept", 256)).collect()
    assert by_row(got) == by_row(want)


def test_pipeline_takes_out_repeated_passages_of_over_50_words(spark):
    passage, shorter = (" ".join(f"{letter}{k}" for k in range(n)) for letter, n in (("a", 51), ("b", 50)))
    docs = spark.createDataFrame([(1, f"One starts. {passage} And ends."), (2, f'Two has "{passage}", too.'),
                                  (3, f"Three {shorter} stays."), (4, f"Four {shorter} as well.")], "doc_id long, text string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: "One starts.  And ends.", 2: "Two has  too.", 3: f"Three {shorter} stays.", 4: f"Four {shorter} as well."}


def test_token_counts_equal_the_library(odd_docs, odd_rows, tokenizers):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = odd_docs.select("doc_id", token_counts.token_count(odd_docs.sparkSession, F.col("text"), path)).collect()
    assert by_row(got) == by_row((i, len(library.encode(t or ""))) for i, t in odd_rows)


def test_piece_codec_round_trip(odd_docs, odd_rows, tokenizers):
    coded = piece_codec.encode_documents(odd_docs.sparkSession, odd_docs, os.path.join(tokenizers, "piece_bpe_32k.model"))
    assert by_row(coded.select("doc_id", "decoded").collect()) == by_row(
        (i, (t or "").replace("▁", " ")) for i, t in odd_rows)


def test_piece_ids_equal_the_library(odd_docs, odd_rows, tokenizers):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    coded = piece_codec.encode_documents(odd_docs.sparkSession, odd_docs, path).select("doc_id", "ids").collect()
    assert by_row((r.doc_id, tuple(np.frombuffer(r.ids, "<u4"))) for r in coded) == by_row(
        (i, tuple(library.encode(t or ""))) for i, t in odd_rows)


def test_token_files_round_trip(odd_docs, odd_rows, tokenizers, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library, spark = Tokenizer.from_file(path), odd_docs.sparkSession
    token_files.write_token_files(spark, odd_docs, path, scratch + "/ids", shard_tokens=50, lanes=8, block_tokens=100)
    got = token_files.read_token_files(spark, scratch + "/ids").orderBy("start").collect()
    ids = [(r.doc_id, tuple(np.frombuffer(r.ids, np.uint32))) for r in got]
    assert Counter(ids) == Counter(
        (i, (*library.encode(t or "", add_special_tokens=False).ids, 2)) for i, t in odd_rows)
    assert [r.start for r in got] == [0, *np.cumsum([len(i) for _, i in ids])[:-1]]
    assert [i for i, _ in ids] == sorted((i for i, _ in ids), key=lambda i: -1 if i is None else i)


def test_damaged_blocks_are_noticed():
    ids = np.arange(1000, dtype=np.uint32) % 37
    symbols, shares = rans.frequency_table(ids)
    checkpoint, payload, checksum = rans.encode_block(ids, symbols, shares, 16)
    with pytest.raises(ValueError, match="damaged"):
        rans.BlockDecoder(symbols, shares).decode(checkpoint, payload, 1000, checksum ^ 1)


def test_personal_data_and_its_contexts(spark):
    # Made-up numbers and addresses.
    seeds = [(k, f"please write down customer number +1 (559) 555-38{k:02d} today") for k in range(12)]
    rows = [*seeds, (50, "new customer number AB12345678 came in"), (51, "mail a.b@c.de_x@y.zz or 10.0.0.256 or 10.0.0.1"),
            (52, "card 4111 1111 1111 1111 not 4111 1111 1111 1112"), (53, None), (None, ""), (54, "seen AB12345678 before")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("email", F.lit(0))
    got = {r.doc_id: r.text for r in contextual_pii.mask(docs).collect()}
    assert got[0] == "please write down customer number <phone> today"
    assert got[50] == "new customer number <identifier> came in" and got[54] == "seen AB12345678 before"
    assert got[51] == "mail <email><email> or 10.0.0.256 or <ip>"
    assert got[52] == "card <card> not 4111 1111 1111 1112" and got[53] is None and got[None] == ""


def test_identifiers_after_patterns_that_only_identifiers_follow(spark):
    # Made-up numbers.
    rows = [(k, f"her customer number +1 (559) 555-38{k:02d} again") for k in range(30)]
    rows += [(100 + k, f"her customer number AB123456{k:02d} and passport code AB123456{k:02d} too") for k in range(8)]
    rows += [(200, "his passport code XY98765432 here"), (201, "a random word XY98765433 here")]
    got = {r.doc_id: r.text for r in contextual_pii.mask(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[200] == "his passport code <identifier> here" and got[201] == rows[-1][1]


def test_packing_keeps_copies_and_sources_apart(odd_docs, odd_rows):
    got = packing.pack(odd_docs, F.col("text"), capacity=500, per_source=2).collect()
    assert sum(r.n_bytes for r in got) == sum(len((t or "").encode()) for _, t in odd_rows)
    room = Counter()
    for r in got:
        room[r.bin_id] += r.n_bytes
    assert max(room.values()) <= 500
    items = [(10, "a", k % 3) for k in range(30)] + [(5, "b", 100 + k) for k in range(20)]
    placed = packing.best_fit(items, 100, 2)
    pairs = [(b, item) for (b, _), item in zip(placed, items)]
    assert max(Counter((b, c) for b, (_, _, c) in pairs).values()) == 1
    assert max(Counter((b, s) for b, (_, s, _) in pairs).values()) <= 2


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:160] = vectors[100]
    vectors = vectors.astype(np.float32).astype(float)
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = neighbours.usable(spark.createDataFrame(
        [(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>"))
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), block=100).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(got[q]))
    assert hits >= 0.9 * 20 * 150


def test_neighbours_recall_with_many_lists(spark):
    vectors = np.random.default_rng(6).normal(size=(6000, 64)).astype(np.float32).astype(float)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0"), list_size=6).collect()
    scores = vectors[::100] @ vectors.T
    scores[np.arange(60), np.arange(0, 6000, 100)] = -np.inf
    true = {(100 * q, int(v)) for q, s in enumerate(scores) for v in np.argsort(-s)[:20]}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)


def test_quality_model_tells_held_out_texts(spark):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("etaoinshr"), 5))
    texts = [" ".join(word() + ("###" if k % 4 == 0 else "") for _ in range(60)) for k in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)] + [(3, None), (None, 1)],
                                   "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels)
    got = {r.doc_id: r.score for r in quality_model.quality_scores(docs, model).collect()}
    assert all((got[k] >= 0.7) == (k % 4 > 0) for k in range(200, 400)) and 0 <= got[900] == got[901] <= 1


def test_empty_tables(spark, odd_docs, tokenizers, scratch):
    empty = odd_docs.limit(0)
    assert line_rules.judge(empty).count() == jaccard_join.near_duplicates(empty).count() == 0
    assert repeated_passages.without_repeats(empty).count() == contextual_pii.mask(empty).count() == 0
    assert packing.pack(empty, F.col("text")).count() == 0
    token_files.write_token_files(spark, empty, os.path.join(tokenizers, "word_bpe_49k.json"), scratch + "/none")
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0
    model = quality_model.fit_quality_model(empty, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality_model.quality_scores(odd_docs.limit(1), model).collect()] == [0.5]


def test_pipeline_stages_take_odd_rows(spark, odd_docs, scratch):
    text = " ".join(f"{k} apples and pears" for k in range(40))
    docs = odd_docs.unionAll(odd_docs.limit(1).withColumn("doc_id", F.lit(100)).withColumn("text", F.lit(text)))
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, "").write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        assert docs.columns == columns
    assert {r.doc_id: r.text for r in docs.collect()}[100] == text


def test_shared_shingles_are_counted_in_small_parts():
    texts = pd.DataFrame({"text": ["x" * 100_000] * 50})
    parts = list(jaccard_join.text_slices(texts))
    assert sum(map(len, parts)) == 50 and max(p["text"].str.len().sum() for p in parts) <= 2 << 20
    rng = np.random.default_rng(5)
    tokens, owner = rng.integers(0, 50, 2000).astype(np.uint64) + np.uint64((1 << 40) - 50), rng.integers(0, 40, 2000).astype(np.int32)
    for far in (0, 1 << 24):  # the second time, sets have numbers too large to be sorted with the hashes
        found = jaccard_join.sorted_postings(tokens, owner + np.int32(far))
        assert list(zip(*map(np.ndarray.tolist, found))) == sorted(set(zip(tokens.tolist(), (owner + far).tolist())))
