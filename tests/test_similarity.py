from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from recograph.operators import similarity
from recograph.operators.catalog import flatten_catalog
from recograph.operators.similarity import co_liked_pairs, similar_games, two_hop_recommendations
from tests.fixtures import graph_frames, record, records_frame


def sets_catalog(spark, sets):
    rows = [record(i, f"g{i}", i, 7.0, list(s)) for i, s in sets.items()]
    return flatten_catalog(records_frame(spark, rows))


def test_co_liked_pairs_brute_force(spark):
    rng = random.Random(2)
    sets = {i: rng.sample(range(100, 112), rng.randrange(0, 8)) + [i] for i in range(1, 60)}
    sets[60] = [100, 100, 101, None]
    got = {(r["x"], r["y"]): r["support"] for r in co_liked_pairs(sets_catalog(spark, sets), 5).collect()}
    counts = {}
    for i, items in sets.items():
        s = sorted({x for x in items if x is not None and x != i})
        for a, b in itertools.combinations(s, 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == {k: v for k, v in counts.items() if v >= 5}


def test_similar_games_exact_and_complete(spark):
    rng = random.Random(4)
    base = list(range(1000, 1030))
    sets = {}
    for i in range(1, 41):
        keep = rng.sample(base, 20 + (i % 10))
        sets[i] = keep + [rng.randrange(2000, 3000) for _ in range(i % 4)]
    sets[41] = []
    got = {(r["x"], r["y"]): r["jaccard"] for r in similar_games(sets_catalog(spark, sets), 0.4).collect()}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a]), set(sets[b])
        if sa and sb:
            truth[(a, b)] = len(sa & sb) / len(sa | sb)
    assert all(truth[k] >= 0.4 and v == pytest.approx(truth[k]) for k, v in got.items())
    strong = [k for k, v in truth.items() if v >= 0.6]
    assert strong and sum(k in got for k in strong) >= 0.9 * len(strong)


def test_two_hop(spark):
    g = graph_frames(spark, range(1, 6), [(1, 2), (2, 3), (1, 4), (4, 3), (2, 5), (1, 5), (3, 1), (1, 1)])
    rows = [tuple(r) for r in two_hop_recommendations(g.edges, 10).collect()]
    assert (1, 1, 3, 2) in rows
    assert all(not (r[0] == 1 and r[2] == 5) for r in rows)
    assert all(r[0] != r[2] for r in rows)


def test_two_hop_ships_lists_and_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LIST_PART", 3)
    rng = random.Random(5)
    links = [(rng.randrange(40), rng.randrange(50)) for _ in range(400)] + [(7, i) for i in range(50)]
    found = two_hop_recommendations(spark.createDataFrame(links, "src long, dst long"), 5)
    liked = {}
    for a, b in links:
        if a != b:
            liked.setdefault(a, set()).add(b)
    expected = set()
    for a, own in liked.items():
        paths = Counter(c for b in own for c in liked.get(b, ()) if c != a and c not in own)
        best = sorted(paths.items(), key=lambda x: (-x[1], x[0]))[:5]
        expected |= {(a, i, c, n) for i, (c, n) in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == expected
    # Single paths appear only after the last shuffle: what counts them needs no further exchange.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Generate explode(items") < plan.index("Exchange")
