"""Edges of iterative graph jobs, laid out so that no task gets all edges of a hot vertex.

Graphs whose every vertex fits a task run faster in ``recograph.operators.blocks``.

A loop joins one row of state per vertex with the edges that leave it, and
sums what arrives at each target.  The edges are partitioned by source and
persisted once, so a round ships only the state.  A trending game, whose edges
would all fall into one partition, is cut into copies: each edge belongs to
one copy of its source, and the game's state is sent to every copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.operators.graph import total_degrees
from recograph.session import cut_lineage

#: Small against a partition's million edges, so that copies which meet in one partition don't overfill it.
EDGES_PER_COPY = 50_000
#: What one task can take of a single vertex where edges lie in blocks (``recograph.operators.blocks``).
EDGES_PER_VERTEX = 20_000_000
#: Groups of vertices whose edge ends are counted first; few enough that tasks send next to nothing.
VERTEX_GROUPS = 4096


def hot_vertices(edges: DataFrame, most: int = EDGES_PER_VERTEX) -> DataFrame | None:
    """(id, copies) of the vertices to split if any has over ``most`` edge ends; else None.

    Counting ends covers loops over the edges, over reversed ones and over
    both.  A copy gets ``EDGES_PER_COPY`` edges at most, so few vertices are
    split and the table is small enough to broadcast.  Vertices are only counted
    one by one if a whole group of them has more than ``most`` ends.
    """
    group = lambda end: F.pmod(F.hash(end), F.lit(VERTEX_GROUPS))
    ends = edges.select(F.explode(F.array(group("src"), group("dst"))).alias("group")).groupBy("group").count()
    if (ends.agg(F.max("count")).first()[0] or 0) <= most:
        return None
    degrees, share = total_degrees(edges), min(most, EDGES_PER_COPY)
    if (degrees.agg(F.max("degree")).first()[0] or 0) <= most:
        return None
    return cut_lineage(degrees.filter(F.col("degree") > share).select("id", F.ceil(F.col("degree") / share).cast("int").alias("copies")))


class LoopEdges:
    """(src, dst, ...) edges, and a flagged edge (v, v, own=true) per id that carries a vertex's own state.

    Columns other than ``src`` and ``dst`` are kept; they are NULL on the
    flagged edges.  ``hot`` comes from ``hot_vertices``.  ``finish`` may turn
    the laid-out edges into others before they are persisted; all edges of a
    source (and ``copy``, if there are hot vertices) are then in one partition.
    Use as a context manager: the persisted edges are released at its end.
    """

    def __init__(
        self, edges: DataFrame, ids: DataFrame, hot: DataFrame | None = None, finish: Callable[[DataFrame], DataFrame] = lambda laid: laid
    ):
        own = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(True).alias("own"))
        laid = edges.withColumn("own", F.lit(False)).unionByName(own, allowMissingColumns=True)
        self.hot, keys = hot, ["src"]
        if hot is not None:
            laid = laid.join(F.broadcast(hot.withColumnRenamed("id", "src")), "src", "left")
            copy = F.when(F.col("own") | F.col("copies").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("copies")))
            laid, keys = laid.withColumn("copy", copy.cast("int")).drop("copies"), ["src", "copy"]
        n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Persisted, not checkpointed: a checkpoint would drop the partitioning that every round relies on.
        self.keys, self.edges = keys, finish(laid.repartition(n, *keys)).persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> LoopEdges:
        return self

    def __exit__(self, *_) -> None:
        self.edges.unpersist()

    def leaving(self, state: DataFrame) -> DataFrame:
        """Each vertex's state beside every edge that leaves it.

        A hash join built on the state: the edges are neither shuffled, sorted
        nor broadcast in any round.
        """
        if self.hot is not None:
            copies = F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)
            state = state.join(F.broadcast(self.hot), "id", "left").withColumn("copy", F.explode(copies)).drop("copies")
        return state.withColumnRenamed("id", "src").hint("shuffle_hash").join(self.edges, self.keys)
