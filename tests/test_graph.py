from __future__ import annotations

import pytest

from recograph.operators.catalog import flatten_catalog
from recograph.operators.graph import (
    build_graph,
    dangling_targets,
    degree_stats,
    graph_stats,
    in_degrees,
    out_degrees,
    reciprocal_pairs,
    total_degrees,
)
from tests.fixtures import record, records_frame


@pytest.fixture(scope="module")
def eight(spark):
    return build_graph(flatten_catalog(records_frame(spark)))


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_vertices_and_placeholders(eight):
    v = {r["id"]: r for r in eight.vertices.collect()}
    assert set(v) == {1, 2, 3, 4, 5, 6, 7, 8, 99}
    assert v[99]["is_placeholder"] and v[99]["title"] == "Unknown" and v[99]["rank"] == 0
    assert not v[7]["is_placeholder"] and v[7]["title"] == "Unknown"
    assert v[6]["rating"] == 0.0 and v[6]["recommendationCount"] == -1
    assert eight.edges.count() == 11


def test_degrees(eight):
    ins = as_map(in_degrees(eight.edges), "id", "in_degree")
    outs = as_map(out_degrees(eight.edges), "id", "out_degree")
    tot = as_map(total_degrees(eight.edges), "id", "degree")
    assert ins == {1: 4, 2: 1, 3: 2, 4: 1, 5: 1, 6: 1, 99: 1}
    assert outs == {1: 3, 2: 2, 3: 2, 4: 3, 7: 1}
    assert tot == {1: 7, 2: 3, 3: 4, 4: 4, 5: 1, 6: 1, 7: 1, 99: 1}
    assert sum(ins.values()) == sum(outs.values()) == 11


def test_stats(eight):
    g = graph_stats(eight).first()
    assert (g["num_vertices"], g["num_edges"]) == (9, 11)
    assert g["avg_degree"] == pytest.approx(11 / 9)
    assert g["density"] == pytest.approx(11 / 72)
    d = degree_stats(eight.edges).first()
    assert d["avg_in_degree"] == pytest.approx(11 / 7) and d["max_in_degree"] == 4
    assert d["avg_out_degree"] == pytest.approx(2.2) and d["max_out_degree"] == 3


def test_dangling(eight):
    rows = [tuple(r) for r in dangling_targets(eight).collect()]
    assert rows == [(99, 1, 1)]


def test_null_ids_and_elements(spark):
    rows = [record(None, "x", 1, 1.0, [1, 2]), record(1, "a", 1, 1.0, [None, 1, 5]), record(1, "a", 1, 1.0, [5])]
    g = build_graph(flatten_catalog(records_frame(spark, rows)))
    assert sorted((r["src"], r["dst"]) for r in g.edges.collect()) == [(1, 1), (1, 5), (1, 5)]
    assert sorted(r["id"] for r in g.vertices.collect()) == [1, 5]
