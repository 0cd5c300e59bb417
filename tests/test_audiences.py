"""Offers to customers, and audience reach from stored summaries."""

import random
from collections import Counter
from itertools import combinations

from recograph.operators.catalog import enrich_catalog, flatten_catalog
from recograph.operators.purchases import also_bought, recommendations
from recograph.operators.reach import audience_reach, merged_summaries, reach_summary
from tests.fixtures import record, records_frame


def test_offers_equal_counting_by_hand(spark):
    rng = random.Random(3)
    baskets = {b: set(rng.sample(range(25), rng.randrange(1, 8))) for b in range(60)}
    bought = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "buyer long, item long")
    shared = Counter(p for items in baskets.values() for a, b in combinations(items, 2) for p in ((a, b), (b, a)))
    lists = {i: sorted(((-n, b) for (a, b), n in shared.items() if a == i and n >= 2))[:5] for i in range(25)}
    expected = {}
    for buyer, items in baskets.items():
        scores = Counter()
        for i in items:
            for n, other in lists[i]:
                scores[other] -= n
        best = sorted((-s, i) for i, s in scores.items() if i not in items)[:4]
        expected |= {(buyer, at): (i, -s) for at, (s, i) in enumerate(best, 1)}
    rows = recommendations(bought, also_bought(bought, length=5), k=4).collect()
    assert {(r["buyer"], r["position"]): (r["item"], r["score"]) for r in rows} == expected


def test_reach_of_two_deliveries(spark):
    taxonomy = spark.createDataFrame([(10, "category", "Economic"), (20, "mechanic", "Drafting"), (21, "mechanic", "Bluff")], "type_id long, kind string, name string")
    rows = [record(i, f"Game {i}", i, 8.5 if i % 2 else 5.0, [i, i + 1, None, i], year=2000 + i % 3 if i % 5 else None,
                   categories=((10, "x"), (10, "x"), (20, "not a category")), mechanics=((20, "y"), (None, None)) if i % 4 else ()) for i in range(40)]
    rows += [record(None, "No id", 1, 8.5, None, categories=(), mechanics=((99, "unknown"),), year=1950)]
    summary = lambda part: reach_summary(enrich_catalog(flatten_catalog(records_frame(spark, part))), taxonomy)
    found = audience_reach(merged_summaries(summary(rows[:25]), summary(rows[15:])))
    got = {tuple(r)[:6]: tuple(r)[6:] for r in found.collect()}
    want = {}
    for r in enrich_catalog(flatten_catalog(records_frame(spark, rows))).collect():
        tags = {t.id for t in r.categories or [] if t.id == 10} | {t.id for t in r.mechanics or [] if t.id in (20, 21)}
        for tag, year, rating in [(t, y, c) for t in [*tags, "all"] for y in (r.year, "all") for c in (r.ratingCategory, "all")]:
            key = tuple(x != "all" for x in (tag, year, rating)) + tuple(None if x == "all" else x for x in (tag, year, rating))
            ids, liked = want.setdefault(key, (set(), set()))
            ids.add(r.id)
            liked.update(r.fans_liked or [])
    assert got == {k: (len(ids - {None}), len(liked - {None})) for k, (ids, liked) in want.items()}
