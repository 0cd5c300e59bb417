"""The recommendation graph: vertices, edges and their degree tables.

A catalogue row with id ``u`` and list ``[t1, t2, ...]`` gives one directed
edge ``u -> t`` per non-NULL element; repeats, self-loops and the edges of
repeated catalogue rows all stay, so the edges are a multiset.  Every id
that is recommended but has no catalogue row becomes a placeholder vertex.

Degree tables are keyed aggregations.  Recommendation targets are heavily
skewed (a trending game sits in a tenth of all lists), so every aggregation
here is one that Spark combines on the map side before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.functions.columns import recommendation_count
from recograph.operators.catalog import dedup_catalog
from recograph.session import cut_lineage

VERTEX_COLUMNS = ["id", "title", "year", "rating", "rank", "recommendationCount"]
PLACEHOLDER_TITLE = "Unknown"


@dataclass(frozen=True)
class Graph:
    """A directed multigraph held as two DataFrames.

    ``vertices``: id, title, year, rating, rank, recommendationCount, is_placeholder.
    ``edges``: src, dst, weight.
    """

    vertices: DataFrame
    edges: DataFrame

    def ids(self) -> DataFrame:
        return self.vertices.select("id")


def graph_edges(catalog: DataFrame) -> DataFrame:
    """One edge (src, dst, weight=1.0) per non-NULL list element of a row with non-NULL id."""
    return (
        catalog.filter(F.col("id").isNotNull())
        .select(F.col("id").alias("src"), F.explode("fans_liked").alias("dst"))
        .filter(F.col("dst").isNotNull())
        .select("src", "dst", F.lit(1.0).alias("weight"))
    )


def graph_vertices(catalog: DataFrame) -> DataFrame:
    """One vertex per non-NULL id from its chosen row; NULL year, rank and rating become 0."""
    counted = catalog.withColumn("recommendationCount", recommendation_count("fans_liked"))
    chosen = dedup_catalog(counted, ["title", "year", "rank", "rating_value", "recommendationCount"], copies=False)
    return chosen.select(
        "id",
        "title",
        F.coalesce("year", F.lit(0)).cast("int").alias("year"),
        F.coalesce("rating_value", F.lit(0.0)).cast("double").alias("rating"),
        F.coalesce("rank", F.lit(0)).cast("int").alias("rank"),
        "recommendationCount",
    )


def placeholder_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """A placeholder vertex for each edge target with no catalogue vertex."""
    missing = edges.select(F.col("dst").alias("id")).distinct().join(vertices.select("id"), "id", "left_anti")
    return missing.select(
        "id",
        F.lit(PLACEHOLDER_TITLE).alias("title"),
        F.lit(0).cast("int").alias("year"),
        F.lit(0.0).alias("rating"),
        F.lit(0).cast("int").alias("rank"),
        F.lit(0).cast("int").alias("recommendationCount"),
        F.lit(True).alias("is_placeholder"),
    )


def build_graph(catalog: DataFrame) -> Graph:
    """Catalogue vertices plus placeholders, and the edge multiset."""
    vertices = graph_vertices(catalog)
    edges = graph_edges(catalog)
    all_vertices = vertices.withColumn("is_placeholder", F.lit(False)).unionByName(
        placeholder_vertices(vertices, edges)
    )
    return Graph(all_vertices, edges)


def persisted_graph(catalog: DataFrame) -> Graph:
    """``build_graph`` with both tables written to checkpoints, for jobs that read them several times.

    Checkpoints rather than cached frames: the catalogue is scanned and
    deduplicated once, and the plans that read the graph start from a plain
    scan, which keeps per-round planning short in the iterative steps.
    """
    g = build_graph(catalog)
    return Graph(cut_lineage(g.vertices), cut_lineage(g.edges))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per target (repeats and self-loops counted); no row for zero."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).cast("long").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edges per source; no row for zero."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).cast("long").alias("out_degree"))


def total_degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree; a self-loop counts twice; no row for degree 0."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).cast("long").alias("degree"))


def graph_stats(graph: Graph) -> DataFrame:
    """One row: vertex and edge counts, mean degree E/V and density E/(V(V-1))."""
    num_edges = graph.edges.agg(F.count(F.lit(1))).scalar()
    counts = graph.vertices.agg(F.count(F.lit(1)).cast("long").alias("num_vertices")).withColumn(
        "num_edges", num_edges.cast("long")
    )
    v = F.col("num_vertices").cast("double")
    e = F.col("num_edges").cast("double")
    return counts.select(
        "num_vertices",
        "num_edges",
        F.when(v > 0, e / v).alias("avg_degree"),
        F.when(v > 1, e / (v * (v - 1))).alias("density"),
    )


def degree_stats(edges: DataFrame) -> DataFrame:
    """Mean and maximum of in- and out-degree over vertices that have such edges."""
    ins = in_degrees(edges)
    outs = out_degrees(edges)
    in_row = ins.agg(F.avg("in_degree").alias("avg_in_degree"), F.max("in_degree").alias("max_in_degree"))
    return in_row.select(
        "avg_in_degree",
        F.col("max_in_degree").cast("long").alias("max_in_degree"),
        outs.agg(F.avg("out_degree")).scalar().alias("avg_out_degree"),
        outs.agg(F.max("out_degree")).scalar().cast("long").alias("max_out_degree"),
    )


def dangling_targets(graph: Graph) -> DataFrame:
    """Placeholder ids with their in-degree and number of distinct recommending games."""
    placeholders = graph.vertices.filter("is_placeholder").select(F.col("id").alias("dst"))
    to_missing = graph.edges.join(placeholders, "dst", "left_semi")
    return to_missing.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).cast("long").alias("in_degree"),
        F.count_distinct("src").cast("long").alias("num_sources"),
    )


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs a < b with at least one edge each way.

    Each directed edge is folded onto its unordered pair with a direction bit;
    a pair is reciprocal when both bits occur.  One aggregation, no self-join.
    """
    folded = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        (F.col("src") > F.col("dst")).cast("int").alias("dir"),
    )
    pairs = folded.groupBy("a", "b").agg(F.min("dir").alias("lo"), F.max("dir").alias("hi"))
    return pairs.filter((F.col("lo") == 0) & (F.col("hi") == 1)).select("a", "b")


def simple_undirected(edges: DataFrame) -> DataFrame:
    """The undirected simple graph: both orientations of every pair a != b linked either way."""
    pairs = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def distinct_edges(edges: DataFrame, drop_self_loops: bool = True) -> DataFrame:
    """Distinct (src, dst) pairs, optionally without self-loops."""
    e = edges.select("src", "dst")
    if drop_self_loops:
        e = e.filter(F.col("src") != F.col("dst"))
    return e.distinct()


def both_ways(edges: DataFrame) -> DataFrame:
    """Every edge, and its reverse with fwd=false."""
    return edges.select("src", "dst", F.lit(True).alias("fwd")).unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(False).alias("fwd"))
    )
