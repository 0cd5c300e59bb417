from __future__ import annotations

import csv
import glob
import os

import pytest

from recograph.operators.catalog import flatten_catalog
from recograph.operators.ranking import (
    influential_games,
    leaderboard,
    pagerank_stats,
    rank_correlation,
    ranking_comparison,
    top_games,
)
from recograph.plans.ranking_job import InvalidCatalog, rank_catalog, run_influence_ranking
from tests.fixtures import record, records_frame


@pytest.fixture(scope="module")
def ranking(spark):
    return rank_catalog(flatten_catalog(records_frame(spark)), tolerance=0.001)


def read_csv_folder(path):
    rows = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            header = next(reader, None)
            rows.extend(reader)
    return header, rows


def test_final_order_and_labels(ranking):
    rows = ranking.collect()
    assert [r["GameID"] for r in rows] == [1, 3, 5, 2, 4, 6, 8]
    assert [r["position"] for r in rows] == list(range(1, 8))
    assert [r["Influence"] for r in rows] == ["Muito Alta", "Muito Alta", "Alta", "Alta", "Média", "Média", "Baixa"]
    assert rows[2]["Title"] is None


def test_csv_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "ranking")
    run_influence_ranking(records_frame(spark), csv_path=out)
    header, rows = read_csv_folder(out)
    assert header == ["GameID", "Title", "Rank", "PageRankScore", "Influence", "Rating", "Year", "Recommendations"]
    assert [r[0] for r in rows] == ["1", "3", "5", "2", "4", "6", "8"]
    assert rows[0][3] == "2.14136278"
    assert rows[3][1] == 'Beta, "Deluxe"'
    assert rows[1][1] == "Gamma – Édition"


def test_invalid_catalogue_fails_and_writes_nothing(spark, scratch_dir):
    out = os.path.join(scratch_dir, "never")
    with pytest.raises(InvalidCatalog):
        run_influence_ranking(records_frame(spark, []), csv_path=out)
    assert not os.path.exists(out)


def test_static_job_and_zero_rounds(spark):
    cat = flatten_catalog(records_frame(spark))
    rows = rank_catalog(cat, tolerance=0.0, max_iterations=30).collect()
    assert rows[0]["PageRankScore"] == pytest.approx(2.14250727, abs=1e-8)
    with pytest.raises(ValueError):
        rank_catalog(cat, tolerance=0.0, max_iterations=0)


def test_reports(ranking):
    assert [r["GameID"] for r in top_games(ranking, 3).collect()] == [1, 3, 5]
    assert [r["position"] for r in influential_games(ranking, 1.0).collect()] == [1, 2, 3, 4]
    board = leaderboard(ranking, 2).collect()
    assert board[1]["title"] == "Gamma – Édition" and board[0]["influence"] == "Muito Alta"
    cmp = {r["position"]: r for r in ranking_comparison(ranking, 10).collect()}
    assert len(cmp) == 7 and cmp[1]["official_game_id"] == 2 and cmp[1]["pr_game_id"] == 1
    stats = pagerank_stats(ranking).first()
    assert stats["num_scores"] == 7 and stats["max_score"] == pytest.approx(2.14136278, abs=1e-8)
    corr = rank_correlation(ranking).first()
    assert corr["num_games"] == 7 and -1.0 <= corr["spearman"] <= 1.0


def test_leaderboard_cuts_long_titles(spark):
    long_title = "Ж" * 60 + "  tail"
    rows = [record(1, long_title, 1, 8.0, [2]), record(2, "b", 2, 7.0, [1])]
    board = leaderboard(rank_catalog(flatten_catalog(records_frame(spark, rows))), 5).collect()
    titles = {r["gameId"]: r["title"] for r in board}
    assert titles[1] == "Ж" * 55


def average_ranks(values, reverse=False):
    order = sorted(set(values), reverse=reverse)
    ranks, pos = {}, 0
    for v in order:
        n = values.count(v)
        ranks[v] = pos + (n + 1) / 2
        pos += n
    return [ranks[v] for v in values]


def test_rank_correlation_matches_spearman_with_ties(spark):
    data = [(1, 3, 2.0), (2, 1, 1.5), (3, 2, 1.5), (4, 5, 0.2), (5, 4, 0.9), (6, 0, 3.0)]
    df = spark.createDataFrame(data, "GameID long, Rank int, PageRankScore double")
    kept = [d for d in data if d[1] >= 1]
    x = average_ranks([d[1] for d in kept])
    y = average_ranks([d[2] for d in kept], reverse=True)
    mx, my = sum(x) / len(x), sum(y) / len(y)
    cov = sum((a - mx) * (b - my) for a, b in zip(x, y))
    expected = cov / (sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y)) ** 0.5
    row = rank_correlation(df).first()
    assert row["num_games"] == 5 and row["spearman"] == pytest.approx(expected)
    one = rank_correlation(df.limit(1)).first()
    assert one["spearman"] is None
