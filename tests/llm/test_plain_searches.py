"""Packing and quality votes against searches that look at every bin and every neighbour."""

import numpy as np
import pytest

from rivulet.llm import packing, quality_model


def plain_best_fit(items, capacity, per_source):
    """The tightest open bin without a conflict for each item, the longest first."""
    bins, placed = [], [None] * len(items)
    for k in sorted(range(len(items)), key=lambda k: -items[k][0]):
        size, source, cluster = items[k]
        fitting = [(capacity - sum(n for n, _, _ in b), at) for at, b in enumerate(bins)
                   if all(c != cluster for _, _, c in b) and sum(s == source for _, s, _ in b) < per_source]
        fitting = [(left, at) for left, at in fitting if left >= max(size, 1)]
        if not fitting:
            fitting = [(capacity, len(bins))]
            bins.append([])
        at = min(fitting)[1]
        placed[k] = (at, len(bins[at]))
        bins[at].append(items[k])
    return placed


def test_best_fit_equals_a_look_at_every_bin():
    rng = np.random.default_rng(4)
    for n in [1, 2, *range(5, 120, 5)]:
        for per_source in (1, 3):
            items = [(int(rng.integers(0, 101)), "abc"[rng.integers(3)], int(rng.integers(n))) for _ in range(n)]
            assert packing.best_fit(items, 100, per_source) == plain_best_fit(items, 100, per_source)


def test_scores_equal_votes_of_sorted_neighbours(spark, odd_docs, odd_rows):
    rng = np.random.default_rng(6)
    texts = [" ".join("".join(rng.choice(list("etaoinshrdlu"), 6)) for _ in range(40)) for _ in range(80)]
    labels = rng.integers(0, 2, 80).tolist()
    counts = np.array([quality_model.term_counts(t) for t in texts])
    model = quality_model.QualityModel.fit(counts, labels, axes=12, neighbours=7)

    def plain_score(text):
        own = (quality_model.term_counts(text) * model.weights) @ model.axes
        votes = []
        for vector, label in zip((counts * model.weights) @ model.axes, labels):
            size = float(np.linalg.norm(own) * np.linalg.norm(vector))
            votes.append((float(own @ vector) / size if size else 0.0, label))
        votes = [(max(cosine, 0) ** 4, label) for cosine, label in sorted(votes, reverse=True)[:7]]
        total = sum(v for v, _ in votes)
        return sum(v * label for v, label in votes) / total if total else 0.5

    in_order = lambda rows: sorted((-1 if i is None else i, score) for i, score in rows)
    got = in_order(map(tuple, quality_model.quality_scores(odd_docs, model, block=3).collect()))
    want = in_order((i, plain_score(t or "")) for i, t in odd_rows)
    assert [i for i, _ in got] == [i for i, _ in want]
    assert [s for _, s in got] == pytest.approx([s for _, s in want], abs=1e-4)
