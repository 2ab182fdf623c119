"""Graph algorithms on small graphs with known answers."""

import numpy as np

from rivulet.operators.graphs import component_roots, page_rank


def test_long_chain_and_islands_are_components(spark):
    chain = [(i + 1, i) for i in range(1000)]
    edges = spark.createDataFrame(chain + [(2000, 2001), (2001, 2000), (3000, 3000)], "src long, dst long")
    roots = {r.node: r.root for r in component_roots(edges).collect()}
    assert roots == {**dict.fromkeys(range(1001), 0), 2000: 2000, 2001: 2000}


def test_page_rank_solves_its_equation(spark):
    links = [("a", "b", 1.0), ("a", "c", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "c", 1.0), ("c", "e", 3.0)]
    got = {r.page: r["rank"] for r in page_rank(spark.createDataFrame(links, "src string, dst string, weight double")).collect()}
    names = sorted(got)
    step = np.zeros((5, 5))
    for s, d, w in links:
        step[names.index(d), names.index(s)] += w
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.where(out > 0, out, 1), 1 / 5)
    want = np.linalg.solve(np.eye(5) - 0.85 * step, np.full(5, 0.15 / 5))
    assert np.allclose([got[n] for n in names], want, atol=1e-6)
