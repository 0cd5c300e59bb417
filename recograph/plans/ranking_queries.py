"""Named ranking queries: PageRank scores, the main job and reports on its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recograph.operators import pagerank as pr
from recograph.operators import ranking as rk
from recograph.plans import graph_queries as gq
from recograph.plans import tables
from recograph.plans.ranking_job import rank_catalog
from recograph.session import work_path
from recograph.sources.sinks import results_json_frame, write_results_json


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta PageRank of every vertex at tolerance 0.001."""
    g = tables.stored_graph(spark, data_dir)
    return pr.pagerank_converged(g.ids(), g.edges, tolerance=0.001)


def pagerank_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every vertex after 30 power-iteration rounds."""
    g = tables.stored_graph(spark, data_dir)
    return pr.pagerank_static(g.ids(), g.edges, max_iterations=30)


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank with every random jump returning to game 101."""
    return pr.personalized_pagerank(tables.stored_graph(spark, data_dir).edges, seed=101)


def approx_pagerank_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every vertex estimated from random walks (200 per vertex)."""
    g = tables.stored_graph(spark, data_dir)
    return pr.pagerank_walks(g.ids(), g.edges, walks_per_vertex=200)


def scores_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged scores joined with vertex attributes, placeholders included."""
    g = tables.stored_graph(spark, data_dir)
    return rk.scores_with_metadata(g, pr.pagerank_converged(g.ids(), g.edges, tolerance=0.001))


def scores_with_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged score beside in-degree for every recommended vertex."""
    g = tables.stored_graph(spark, data_dir)
    return rk.scores_with_in_degree(g.edges, pr.pagerank_converged(g.ids(), g.edges, tolerance=0.001))


def influence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job at tolerance 0.001; writes the ranked CSV folder and returns its rows."""
    return rank_catalog(tables.catalog(spark, data_dir), tolerance=0.001,
                        csv_path=work_path(spark, "influence-ranking-csv"))


def influence_ranking_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job with tolerance 0 and 30 rounds of static PageRank."""
    return rank_catalog(tables.catalog(spark, data_dir), tolerance=0.0, max_iterations=30,
                        csv_path=work_path(spark, "influence-ranking-static-csv"))


def _ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_catalog(tables.catalog(spark, data_dir), tolerance=0.001)


def influence_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ranked game, the five recommending games that pass it most of its score."""
    g = tables.stored_graph(spark, data_dir)
    scores = pr.pagerank_converged(g.ids(), g.edges, tolerance=0.001)
    return rk.influence_sources(rk.final_ranking(rk.scores_with_metadata(g, scores)), scores, g.edges, k=5)


def influence_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked results written as JSON Lines, read back."""
    path = work_path(spark, "influence-results-json")
    write_results_json(_ranking(spark, data_dir), path)
    schema = results_json_frame(_empty_ranking(spark)).schema
    return spark.read.schema(schema).json(path)


def _empty_ranking(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "position int, GameID bigint, Title string, Rank int, PageRankScore double, Influence string, "
            "Rating double, Year int, Recommendations int"
    )


def top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.top_games(_ranking(spark, data_dir), k=20)


def influential_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.influential_games(_ranking(spark, data_dir), min_score=0.01)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.leaderboard(_ranking(spark, data_dir), k=20)


def ranking_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.ranking_comparison(_ranking(spark, data_dir), k=10)


def pagerank_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.pagerank_stats(_ranking(spark, data_dir))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.rank_correlation(_ranking(spark, data_dir))


# DuckDB statements that state what the queries return (see catalog_queries).
# Both PageRank recurrences are recursive common table expressions whose
# recursive term aggregates; each repeated edge is its own row.
_GRAPH = """
v AS (SELECT id FROM (""" + gq.BUILD_GRAPH_SQL + """)),
e AS (""" + gq.GRAPH_EDGES_SQL + """),
od AS (SELECT src, count(*) AS n FROM e GROUP BY src),
ew AS (SELECT e.src, e.dst, 1.0 / od.n AS w FROM e JOIN od ON e.src = od.src)
"""

PAGERANK_CONVERGED_SQL = """
WITH RECURSIVE """ + _GRAPH + """,
d(k, id, d) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM v
  UNION ALL
  SELECT d.k + 1, ew.dst, CAST(0.85 AS DOUBLE) * sum(d.d * ew.w)
  FROM d JOIN ew ON ew.src = d.id WHERE d.d > 0.001 GROUP BY d.k + 1, ew.dst
),
raw AS (SELECT id, sum(d) AS raw FROM d GROUP BY id)
SELECT id, raw * (SELECT count(*) FROM raw) / (SELECT sum(raw) FROM raw) AS pageRankScore FROM raw
"""

PAGERANK_STATIC_SQL = """
WITH RECURSIVE """ + _GRAPH + """,
x AS (SELECT src, dst, w FROM ew UNION ALL SELECT id, id, CAST(0.0 AS DOUBLE) FROM v),
r(k, id, r) AS (
  SELECT 0, id, CAST(1.0 AS DOUBLE) FROM v
  UNION ALL
  SELECT r.k + 1, x.dst, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * sum(r.r * x.w)
  FROM r JOIN x ON x.src = r.id WHERE r.k < 30 GROUP BY r.k + 1, x.dst
),
f AS (SELECT id, r FROM r WHERE k = 30)
SELECT id, r * (SELECT count(*) FROM f) / (SELECT sum(r) FROM f) AS pageRankScore FROM f
"""

INFLUENCE_RANKING_SQL = """
WITH s AS (""" + PAGERANK_CONVERGED_SQL + """), g AS (""" + gq.BUILD_GRAPH_SQL + """),
j AS (SELECT g.id AS GameID, g.title AS Title, g.rank AS Rank, s.pageRankScore AS PageRankScore,
             CASE WHEN s.pageRankScore > 1.5 THEN 'Muito Alta' WHEN s.pageRankScore > 1.0 THEN 'Alta'
                  WHEN s.pageRankScore > 0.5 THEN 'Média' ELSE 'Baixa' END AS Influence,
             g.rating AS Rating, g.year AS Year, g.recommendationCount AS Recommendations
      FROM s JOIN g ON s.id = g.id WHERE g.title IS DISTINCT FROM 'Unknown')
SELECT CAST(row_number() OVER (ORDER BY PageRankScore DESC, GameID) AS INTEGER) AS position, * FROM j
"""

TOP_GAMES_SQL = "SELECT * FROM (" + INFLUENCE_RANKING_SQL + ") WHERE position <= 20"

PAGERANK_STATS_SQL = """
SELECT min(PageRankScore) AS min_score, max(PageRankScore) AS max_score, avg(PageRankScore) AS avg_score,
       CAST(count(*) AS BIGINT) AS num_scores
FROM (""" + INFLUENCE_RANKING_SQL + ")"

LEADERBOARD_SQL = """
SELECT position, GameID AS gameId, PageRankScore AS pageRankScore, Influence AS influence, Rating AS rating,
       Recommendations AS recommendationCount, substring(Title, 1, 55) AS title
FROM (""" + INFLUENCE_RANKING_SQL + ") WHERE position <= 20"

INFLUENTIAL_GAMES_SQL = """
SELECT position, GameID, Title, PageRankScore, Influence, Rating
FROM (""" + INFLUENCE_RANKING_SQL + ") WHERE PageRankScore > 0.01"

SCORES_WITH_METADATA_SQL = """
WITH s AS (""" + PAGERANK_CONVERGED_SQL + """), g AS (""" + gq.BUILD_GRAPH_SQL + """)
SELECT g.id AS gameId, g.title AS gameTitle, g.rank, s.pageRankScore, g.rating, g.year, g.recommendationCount
FROM s JOIN g ON s.id = g.id
"""

SCORES_WITH_IN_DEGREE_SQL = """
WITH s AS (""" + PAGERANK_CONVERGED_SQL + """), i AS (""" + gq.IN_DEGREES_SQL + """)
SELECT i.id AS gameId, s.pageRankScore, CAST(i.in_degree AS DOUBLE) AS inDegree FROM i JOIN s ON i.id = s.id
"""

INFLUENCE_RANKING_STATIC_SQL = INFLUENCE_RANKING_SQL.replace(PAGERANK_CONVERGED_SQL, PAGERANK_STATIC_SQL)

RANKING_COMPARISON_SQL = """
WITH r AS (""" + INFLUENCE_RANKING_SQL + """),
l AS (SELECT position, GameID AS pr_game_id, Title AS pr_title, PageRankScore AS pr_score FROM r WHERE position <= 10),
o AS (SELECT CAST(row_number() OVER (ORDER BY Rank, GameID) AS INTEGER) AS position, GameID AS official_game_id,
             Title AS official_title, Rank AS official_rank FROM r WHERE Rank >= 1),
o10 AS (SELECT * FROM o WHERE position <= 10)
SELECT coalesce(l.position, o10.position) AS position, pr_game_id, pr_title, pr_score,
       official_game_id, official_title, official_rank
FROM l FULL OUTER JOIN o10 ON l.position = o10.position
"""

RANK_CORRELATION_SQL = """
WITH r AS (SELECT * FROM (""" + INFLUENCE_RANKING_SQL + """) WHERE Rank >= 1),
a AS (SELECT rank() OVER (ORDER BY Rank) + (count(*) OVER (PARTITION BY Rank) - 1) / 2.0 AS x,
             rank() OVER (ORDER BY PageRankScore DESC) + (count(*) OVER (PARTITION BY PageRankScore) - 1) / 2.0 AS y
      FROM r)
SELECT CAST(count(*) AS BIGINT) AS num_games,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS spearman
FROM a
"""
