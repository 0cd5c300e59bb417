"""Named graph queries: construction, degrees, structure, components, traversals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recograph.operators import components as comp
from recograph.operators import graph as g
from recograph.operators import structure as st
from recograph.operators import ties
from recograph.plans import tables


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recommendation list entry as a directed edge (a multiset)."""
    return g.graph_edges(tables.catalog(spark, data_dir))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per catalogue id from its chosen row."""
    return g.graph_vertices(tables.catalog(spark, data_dir))


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vertices: catalogue games and placeholders for recommended ids without a record."""
    return tables.graph(spark, data_dir).vertices


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.in_degrees(tables.graph(spark, data_dir).edges)


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.out_degrees(tables.graph(spark, data_dir).edges)


def total_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.total_degrees(tables.graph(spark, data_dir).edges)


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.graph_stats(tables.stored_graph(spark, data_dir))


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.degree_stats(tables.stored_graph(spark, data_dir).edges)


def dangling_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.dangling_targets(tables.stored_graph(spark, data_dir))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.reciprocal_pairs(tables.graph(spark, data_dir).edges)


def hub_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.hub_threshold(g.total_degrees(tables.stored_graph(spark, data_dir).edges))


def hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.hubs(g.total_degrees(tables.stored_graph(spark, data_dir).edges))


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.top_hubs(tables.stored_graph(spark, data_dir), k=15)


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.top_in_degree(tables.stored_graph(spark, data_dir), k=10)


def top_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.top_out_degree(tables.stored_graph(spark, data_dir), k=10)


def influence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.influence_profile(tables.stored_graph(spark, data_dir))


def scc(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.strongly_connected_components(tables.stored_graph(spark, data_dir))


def scc_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.scc_count(scc(spark, data_dir))


def scc_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.scc_sizes(scc(spark, data_dir))


def top_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.top_components(scc(spark, data_dir), k=5)


def structure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = tables.stored_graph(spark, data_dir)
    return st.structure_report(graph, comp.strongly_connected_components(graph))


def weakly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.weakly_connected_components(tables.stored_graph(spark, data_dir))


def hop_distance_from_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.hop_distance(tables.stored_graph(spark, data_dir).edges, seed=101)


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.triangle_count(tables.stored_graph(spark, data_dir))


def k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.k_core(tables.stored_graph(spark, data_dir))


def tied_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How firmly each pair of linked games is held together by shared neighbours, and the group it belongs to."""
    return ties.tied_groups(tables.stored_graph(spark, data_dir))


# DuckDB statements that state what the queries return (see catalog_queries).
GRAPH_EDGES_SQL = """
SELECT id AS src, CAST(t.dst AS BIGINT) AS dst, CAST(1.0 AS DOUBLE) AS weight
FROM game_records, unnest(struct_extract(recommendations, 'fans_liked')) AS t(dst)
WHERE id IS NOT NULL AND t.dst IS NOT NULL
"""

GRAPH_VERTICES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY struct_extract(rating, 'num_of_reviews') DESC NULLS LAST,
                                 rank ASC NULLS LAST, title ASC NULLS LAST,
                                 len(struct_extract(recommendations, 'fans_liked')) DESC NULLS LAST, year ASC NULLS FIRST,
                                 struct_extract(rating, 'rating') ASC NULLS FIRST,
                                 struct_extract(recommendations, 'fans_liked') ASC NULLS FIRST) AS rn
  FROM game_records WHERE id IS NOT NULL)
SELECT id, title, CAST(coalesce(year, 0) AS INTEGER) AS year,
       CAST(coalesce(struct_extract(rating, 'rating'), 0.0) AS DOUBLE) AS rating,
       CAST(coalesce(rank, 0) AS INTEGER) AS rank,
       CAST(CASE WHEN struct_extract(recommendations, 'fans_liked') IS NULL THEN -1
                 ELSE len(struct_extract(recommendations, 'fans_liked')) END AS INTEGER) AS recommendationCount
FROM r WHERE rn = 1
"""

BUILD_GRAPH_SQL = """
WITH v AS (""" + GRAPH_VERTICES_SQL + """), e AS (""" + GRAPH_EDGES_SQL + """)
SELECT *, false AS is_placeholder FROM v
UNION ALL
SELECT DISTINCT dst AS id, 'Unknown' AS title, 0 AS year, CAST(0.0 AS DOUBLE) AS rating, 0 AS rank,
       0 AS recommendationCount, true AS is_placeholder
FROM e WHERE dst NOT IN (SELECT id FROM v)
"""

IN_DEGREES_SQL = """
WITH e AS (""" + GRAPH_EDGES_SQL + """)
SELECT dst AS id, CAST(count(*) AS BIGINT) AS in_degree FROM e GROUP BY dst
"""

OUT_DEGREES_SQL = """
WITH e AS (""" + GRAPH_EDGES_SQL + """)
SELECT src AS id, CAST(count(*) AS BIGINT) AS out_degree FROM e GROUP BY src
"""

TOTAL_DEGREES_SQL = """
WITH e AS (""" + GRAPH_EDGES_SQL + """), ends AS (SELECT src AS id FROM e UNION ALL SELECT dst FROM e)
SELECT id, CAST(count(*) AS BIGINT) AS degree FROM ends GROUP BY id
"""

GRAPH_STATS_SQL = """
WITH v AS (""" + BUILD_GRAPH_SQL + """), e AS (""" + GRAPH_EDGES_SQL + """),
c AS (SELECT (SELECT count(*) FROM v) AS nv, (SELECT count(*) FROM e) AS ne)
SELECT CAST(nv AS BIGINT) AS num_vertices, CAST(ne AS BIGINT) AS num_edges,
       CASE WHEN nv > 0 THEN ne / nv END AS avg_degree,
       CASE WHEN nv > 1 THEN ne / (nv * (nv - 1.0)) END AS density
FROM c
"""

DEGREE_STATS_SQL = """
WITH i AS (""" + IN_DEGREES_SQL + """), o AS (""" + OUT_DEGREES_SQL + """)
SELECT (SELECT avg(in_degree) FROM i) AS avg_in_degree, (SELECT max(in_degree) FROM i) AS max_in_degree,
       (SELECT avg(out_degree) FROM o) AS avg_out_degree, (SELECT max(out_degree) FROM o) AS max_out_degree
"""

DANGLING_TARGETS_SQL = """
WITH v AS (""" + BUILD_GRAPH_SQL + """), e AS (""" + GRAPH_EDGES_SQL + """)
SELECT dst AS id, CAST(count(*) AS BIGINT) AS in_degree, CAST(count(DISTINCT src) AS BIGINT) AS num_sources
FROM e WHERE dst IN (SELECT id FROM v WHERE is_placeholder) GROUP BY dst
"""

RECIPROCAL_PAIRS_SQL = """
WITH e AS (""" + GRAPH_EDGES_SQL + """)
SELECT DISTINCT e1.src AS a, e1.dst AS b FROM e e1 JOIN e e2 ON e1.src = e2.dst AND e1.dst = e2.src
WHERE e1.src < e1.dst
"""

HUB_THRESHOLD_SQL = """
WITH d AS (""" + TOTAL_DEGREES_SQL + """)
SELECT avg(degree) AS mean_degree, stddev_pop(degree) AS stddev_degree,
       avg(degree) + stddev_pop(degree) AS threshold FROM d
"""

HUBS_SQL = """
WITH d AS (""" + TOTAL_DEGREES_SQL + """), t AS (""" + HUB_THRESHOLD_SQL + """)
SELECT id, degree FROM d WHERE degree > (SELECT threshold FROM t)
"""

TOP_HUBS_SQL = """
WITH h AS (""" + HUBS_SQL + """), v AS (""" + BUILD_GRAPH_SQL + """),
r AS (SELECT h.id, h.degree, row_number() OVER (ORDER BY h.degree DESC, h.id) AS position FROM h)
SELECT CAST(position AS INTEGER) AS position, r.id, v.title, r.degree, v.rating
FROM r JOIN v ON r.id = v.id WHERE position <= 15
"""

TOP_IN_DEGREE_SQL = """
WITH d AS (""" + IN_DEGREES_SQL + """), v AS (""" + BUILD_GRAPH_SQL + """),
r AS (SELECT id, in_degree, row_number() OVER (ORDER BY in_degree DESC, id) AS position FROM d)
SELECT CAST(position AS INTEGER) AS position, r.id, v.title, r.in_degree
FROM r JOIN v ON r.id = v.id WHERE position <= 10
"""

TOP_OUT_DEGREE_SQL = """
WITH d AS (""" + OUT_DEGREES_SQL + """), v AS (""" + BUILD_GRAPH_SQL + """),
r AS (SELECT id, out_degree, row_number() OVER (ORDER BY out_degree DESC, id) AS position FROM d)
SELECT CAST(position AS INTEGER) AS position, r.id, v.title, r.out_degree
FROM r JOIN v ON r.id = v.id WHERE position <= 10
"""

INFLUENCE_PROFILE_SQL = """
WITH v AS (""" + BUILD_GRAPH_SQL + """), i AS (""" + IN_DEGREES_SQL + """), o AS (""" + OUT_DEGREES_SQL + """),
p AS (""" + RECIPROCAL_PAIRS_SQL + """),
r AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM p UNION ALL SELECT b FROM p) GROUP BY id)
SELECT v.id AS gameId, v.title, CAST(coalesce(i.in_degree, 0) AS BIGINT) AS inDegree,
       CAST(coalesce(o.out_degree, 0) AS BIGINT) AS outDegree, CAST(coalesce(r.n, 0) AS BIGINT) AS reciprocalLinks
FROM v LEFT JOIN i ON v.id = i.id LEFT JOIN o ON v.id = o.id LEFT JOIN r ON v.id = r.id
"""

TRIANGLE_COUNT_SQL = """
WITH v AS (""" + BUILD_GRAPH_SQL + """), e AS (""" + GRAPH_EDGES_SQL + """),
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (SELECT u1.a AS x, u1.b AS y, u2.b AS z FROM u u1 JOIN u u2 ON u1.a = u2.a AND u1.b < u2.b
      JOIN u u3 ON u3.a = u1.b AND u3.b = u2.b),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
      GROUP BY id)
SELECT v.id, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles FROM v LEFT JOIN c ON v.id = c.id
"""
