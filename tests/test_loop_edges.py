from __future__ import annotations

from pyspark.sql import functions as F

from recograph.operators import loop_edges
from recograph.operators.loop_edges import LoopEdges, hot_vertices
from recograph.operators.pagerank import pagerank_converged


def test_edges_of_a_star_spread_over_all_partitions(spark):
    edges = spark.range(1, 8001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    hot = hot_vertices(edges, 100)
    assert [tuple(r) for r in hot.collect()] == [(0, 80)]
    with LoopEdges(edges, spark.range(1), hot) as e:
        sizes = [r["count"] for r in e.edges.groupBy(F.spark_partition_id()).count().collect()]
        reached = e.leaving(spark.range(1)).filter("NOT own").select("dst")
        assert reached.count() == reached.distinct().count() == 8000
    assert max(sizes) <= 2 * 8000 / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_small_graphs_are_not_split(spark):
    edges = spark.range(1, 9).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    assert hot_vertices(edges) is None
    assert hot_vertices(edges, 8) is None


def test_vertices_are_counted_one_by_one_only_if_a_group_is_large(spark, monkeypatch):
    monkeypatch.setattr(loop_edges, "VERTEX_GROUPS", 1)
    edges = spark.range(1, 9).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    assert hot_vertices(edges, 15) is None
    assert [r["id"] for r in hot_vertices(edges, 7).collect()] == [0]
    monkeypatch.setattr(loop_edges, "total_degrees", None)
    assert hot_vertices(edges, 16) is None
