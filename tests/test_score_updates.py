"""Scores that follow changes of the catalogue, where they come from, and look-ups as of a moment."""

import random
from collections import Counter
from datetime import datetime

import pytest
from recograph.operators.ranking import influence_sources
from tests.fixtures import graph_frames


def plain_scores(ids, edges):
    out, score = Counter(a for a, _ in edges), dict.fromkeys(ids, 1.0)
    for _ in range(400):
        new = dict.fromkeys(ids, 0.15)
        for a, b in edges:
            new[b] += 0.85 * score[a] / out[a]
        score = new
    return {v: s * len(ids) / sum(score.values()) for v, s in score.items()}


def test_sources_of_influence(spark):
    edges = graph_frames(spark, range(5), [(0, 2), (0, 2), (0, 3), (1, 2), (2, 2), (3, 4)]).edges
    scores = spark.createDataFrame([(0, 3.0), (1, 2.0), (2, 1.0), (3, 1.0), (4, 1.0)], "id long, pageRankScore double")
    ranking = spark.createDataFrame([(2,), (3,), (0,)], "GameID long")
    rows = {(r["GameID"], r["position"]): tuple(r)[2:] for r in influence_sources(ranking, scores, edges, k=2).collect()}
    total = 0.85 * (2.0 + 2.0 + 1.0)
    assert rows == {
        (2, 1): (0, pytest.approx(1.7), pytest.approx(1.7 / total)), (2, 2): (1, pytest.approx(1.7), pytest.approx(1.7 / total)),
        (3, 1): (0, pytest.approx(0.85), pytest.approx(1.0)),
    }
