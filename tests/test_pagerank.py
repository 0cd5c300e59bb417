from __future__ import annotations

import random

import pytest

from recograph.operators.catalog import flatten_catalog
from recograph.operators.graph import build_graph
from recograph.operators.pagerank import pagerank_converged, pagerank_static, personalized_pagerank
from tests.fixtures import CONVERGED, STATIC_1, STATIC_30, graph_frames, records_frame


@pytest.fixture(scope="module")
def eight(spark):
    return build_graph(flatten_catalog(records_frame(spark)))


def scores(df, col="pageRankScore"):
    return {r["id"]: r[col] for r in df.collect()}


def test_converged_matches_known_values(eight):
    got = scores(pagerank_converged(eight.ids(), eight.edges, 0.001))
    assert got == pytest.approx(CONVERGED, abs=1e-8)
    assert sum(got.values()) == pytest.approx(9.0)


@pytest.mark.parametrize("rounds,expected", [(30, STATIC_30), (1, STATIC_1)])
def test_static_matches_known_values(eight, rounds, expected):
    got = scores(pagerank_static(eight.ids(), eight.edges, rounds))
    assert got == pytest.approx(expected, abs=1e-8)


def test_large_tolerance_gives_ones(eight):
    got = scores(pagerank_converged(eight.ids(), eight.edges, 0.2))
    assert all(v == pytest.approx(1.0) for v in got.values())


def test_static_rejects_zero_rounds(eight):
    with pytest.raises(ValueError):
        pagerank_static(eight.ids(), eight.edges, 0)


def brute_delta_pagerank(vertices, edges, tol):
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    d = {v: 0.15 for v in vertices}
    raw = dict(d)
    while True:
        nxt = {}
        for s, t in edges:
            if d.get(s, 0.0) > tol:
                nxt[t] = nxt.get(t, 0.0) + 0.85 * d[s] / out[s]
        if not nxt:
            break
        for v, x in nxt.items():
            raw[v] += x
        d = nxt
    total = sum(raw.values())
    return {v: raw[v] * len(vertices) / total for v in vertices}


def test_converged_random_graph_against_brute_force(spark):
    rng = random.Random(3)
    vertices = list(range(40))
    edges = [(rng.randrange(30), rng.randrange(40)) for _ in range(160)] + [(5, 5), (6, 7), (6, 7)]
    g = graph_frames(spark, vertices, edges)
    got = scores(pagerank_converged(g.ids(), g.edges, 0.001))
    assert got == pytest.approx(brute_delta_pagerank(vertices, edges, 0.001), abs=1e-9)


def test_partitioning_does_not_change_scores(spark, eight):
    a = scores(pagerank_converged(eight.ids(), eight.edges, 0.001))
    b = scores(pagerank_converged(eight.ids().repartition(3), eight.edges.repartition(5).orderBy("dst"), 0.001))
    assert a == pytest.approx(b, abs=1e-12)


def test_personalized_pagerank_solves_its_equation(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (2, 2), (5, 1)]
    g = graph_frames(spark, range(1, 6), edges)
    got = scores(personalized_pagerank(g.edges, seed=1, tolerance=1e-10), "score")
    assert set(got) == {1, 2, 3, 4}
    out = {1: 1, 2: 2, 3: 2, 5: 1}
    for v in got:
        rhs = (0.15 if v == 1 else 0.0) + 0.85 * sum(got.get(u, 0.0) / out[u] for u, t in edges if t == v)
        assert got[v] == pytest.approx(rhs, rel=1e-8)
    missing = scores(personalized_pagerank(g.edges, seed=42), "score")
    assert missing == {42: pytest.approx(0.15)}


def test_random_walk_estimate_is_close(spark):
    from recograph.operators.pagerank import pagerank_walks

    rng = random.Random(21)
    vertices = list(range(120))
    edges = [(rng.randrange(100), rng.randrange(120)) for _ in range(700)] + [(1, 1), (2, 3), (2, 3)]
    g = graph_frames(spark, vertices, edges)
    exact = scores(pagerank_static(g.ids(), g.edges, 200))
    est = scores(pagerank_walks(g.ids(), g.edges, walks_per_vertex=400), "est_score")
    assert sum(est.values()) == pytest.approx(len(vertices), rel=1e-9)
    big = [v for v in vertices if exact[v] >= 1.0]
    off = [v for v in big if abs(est[v] - exact[v]) > 0.1 * exact[v]]
    assert len(off) <= max(1, 0.01 * len(big))
