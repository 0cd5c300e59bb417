from __future__ import annotations

import random
from collections import Counter

import pytest

from recograph.operators import purchases as operators
from recograph.operators.graph import graph_edges
from recograph.operators.purchases import also_bought, purchases


def listed(bought, length, least):
    """The lists by counting every pair of every buyer."""
    shared = Counter((a, b) for items in bought.values() for a in items for b in items if a != b)
    out = {}
    for a, b in sorted((p for p, n in shared.items() if n >= least), key=lambda p: (p[0], -shared[p], p[1])):
        out.setdefault(a, []).append((b, shared[a, b]))
    return {a: found[:length] for a, found in out.items()}


@pytest.mark.parametrize("most_items", [3, 6, 1000])
def test_lists_are_the_same_however_buyers_are_counted(spark, most_items):
    rng = random.Random(4)
    bought = {b: set(rng.sample(range(40), rng.choice([1, 2, 3, 5]))) for b in range(25)}
    bought |= {100: set(range(40)), 101: set(range(5, 35)), 102: set(range(0, 40, 2))}
    frame = spark.createDataFrame([(b, i) for b, items in bought.items() for i in items], "buyer long, item long")
    got = {r["id"]: [tuple(x) for x in r["fans_liked"]] for r in also_bought(frame, 4, 2, most_items).collect()}
    assert got == listed(bought, 4, 2)


def test_purchases_count_once_and_need_an_order(spark):
    orders = spark.createDataFrame([(1, 7), (2, 7), (3, None), (None, 8)], "o_orderkey long, o_custkey long")
    lines = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (2, None), (3, 6), (4, 6), (None, 6)], "l_orderkey long, l_partkey long")
    assert [tuple(r) for r in purchases(orders, lines).collect()] == [(7, 5)]
    assert also_bought(purchases(orders, lines)).isEmpty()


def test_graph_reads_the_lists(spark):
    frame = spark.createDataFrame([(b, i) for b in (1, 2) for i in (10, 20)], "buyer long, item long")
    lists = also_bought(frame).selectExpr("id", "fans_liked.liked_id AS fans_liked")
    assert sorted((r["src"], r["dst"]) for r in graph_edges(lists).collect()) == [(10, 20), (20, 10)]


def test_more_pairs_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(operators, "PAIRS_PER_TASK", 10)
    bought = {b: {b % 7, *range(10, 20)} for b in range(20)}
    frame = spark.createDataFrame([(b, i) for b, items in bought.items() for i in items], "buyer long, item long")
    counted = operators._bought_together(frame, 1)
    assert counted.rdd.getNumPartitions() == 20 * 55 // 10
    want = Counter((a, b) for items in bought.values() for a in items for b in items if a < b)
    assert {(r["a"], r["b"]): r["shared"] for r in counted.collect()} == want
