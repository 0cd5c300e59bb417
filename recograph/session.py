"""Session-level helpers: where to cut lineage, and how to number sorted rows.

Iterative operators (PageRank, components, traversals) loop on the driver and
must cut their lineage as they go, or the plan and the recovery chain grow
with every round.  They use reliable checkpoints in the folder the cluster
names in ``spark.checkpoint.dir``, so a lost executor costs a recomputation
from the last checkpoint and never a failed job.
"""

from __future__ import annotations

import functools
import inspect
import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    It comes from ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session with neither
    gets a fresh temporary folder of its own; on a cluster that is an error,
    because a machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        conf = tempfile.mkdtemp(prefix="recograph-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for tables a job writes."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/recograph/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, hold: bool = False) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return the checkpointed frame.

    Writing the checkpoint re-runs only the frame's last stage (earlier
    stages are served from their shuffle files); ``hold`` persists the frame
    while the checkpoint is written, for frames whose last stage is costly.
    """
    checkpoint_dir(df.sparkSession)
    if not hold:
        return df.checkpoint(eager=True)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint(eager=True)
    held.unpersist()
    return out


def loop_partitions(spark: SparkSession, edges: DataFrame, rows_per_partition: int = 1_000_000) -> int:
    """Partitions for an iterative loop over ``edges``.

    About ``rows_per_partition`` edges per partition, at least the cluster's
    default parallelism, and never more than ``spark.sql.shuffle.partitions``,
    so a large graph uses the session's setting and a small one does not pay
    for hundreds of near-empty tasks in every round.
    """
    ceiling = int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = int(spark.sparkContext.defaultParallelism)
    wanted = -(-edges.count() // int(rows_per_partition))
    return max(1, min(ceiling, max(floor, wanted)))


@contextmanager
def loop_settings(spark: SparkSession, partitions: int | None = None):
    """Session settings for iterative rounds, restored on exit.

    Adaptive execution is switched off while a loop runs: every round joins
    a state that is already hash-partitioned by vertex with edges that are
    persisted with the same partitioning, so there is no shuffle for AQE to
    coalesce or split, and re-planning each stage only adds latency to every
    round.  ``partitions`` (from ``loop_partitions``) sets the shuffle width
    the loop's aggregations and its source-partitioned edges share.  The
    session's own values are put back afterwards.
    """
    settings = {"spark.sql.adaptive.enabled": "false"}
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(int(partitions))
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def graph_loop(fn):
    """Run a graph algorithm inside ``loop_settings`` sized by its edges.

    The edges are the function's ``edges`` argument, or the edges of its
    ``graph`` argument.
    """

    @functools.wraps(fn)
    def run(*args, **kwargs):
        bound = inspect.signature(fn).bind(*args, **kwargs)
        edges = bound.arguments.get("edges")
        if edges is None:
            edges = bound.arguments["graph"].edges
        spark = edges.sparkSession
        with loop_settings(spark, loop_partitions(spark, edges)):
            return fn(*args, **kwargs)

    return run


def iterate(
    state: DataFrame,
    step,
    done,
    batch: int = 3,
    max_rounds: int | None = None,
    what: str = "iteration",
) -> tuple[DataFrame, int]:
    """Run ``state = step(state, round)`` until ``done(state, rounds)``; returns (state, rounds).

    ``step`` must refer to its input once, so that a batch of rounds is one
    linear plan.  Rounds run lazily in batches of ``batch``; after each batch
    the state is checkpointed (cutting the plan and the recovery chain) and
    ``done`` is tested once.  ``step`` must be idempotent at the fixed point,
    so rounds run after convergence change nothing.  Raises if
    ``max_rounds`` is reached first.
    """
    rounds = 0
    with loop_settings(state.sparkSession):
        while True:
            for _ in range(max(1, int(batch))):
                state = step(state, rounds)
                rounds += 1
            state = cut_lineage(state)
            if done(state, rounds):
                return state, rounds
            if max_rounds is not None and rounds >= max_rounds:
                raise RuntimeError(f"{what} did not converge in {max_rounds} rounds")


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``position`` in the total order ``order`` without one-task windows.

    The frame is range-partitioned and sorted, each row gets its index inside
    its partition, and a per-partition offset (one row per partition, so a
    bounded broadcast) is added.  ``order`` must be a total order (end with a
    unique key) for positions to be deterministic.  The sorted frame is
    checkpointed first so that both passes see the same partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    sorted_df = cut_lineage(sorted_df)
    part = F.shiftrightunsigned(F.col("_rid"), 33)
    local = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted_df.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = (
        sorted_df.withColumn("_pid", part)
        .join(F.broadcast(offsets), "_pid", "left")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + F.lit(1)).cast("int"))
        .drop("_pid", "_off", "_rid")
    )
    return out.sortWithinPartitions(*order)


def top_k_with_position(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k.

    The limit is planned as a bounded top-k (``TakeOrderedAndProject``), so
    only k rows per partition ever leave the scan, and the numbering window
    runs over those k rows alone.
    """
    top = df.orderBy(*order).limit(int(k))
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def average_ranks(df: DataFrame, value: str, ascending: bool = True, name: str = "avg_rank") -> DataFrame:
    """Average 1-based rank of each distinct non-NULL ``value`` (ties share the mean position).

    avg_rank(x) = (rows ordered before x) + (rows equal to x + 1) / 2.  The
    running count is a prefix sum over the distinct values, computed per
    range partition and shifted by per-partition offsets, so no step holds
    more than one partition.  Returns (value, avg_rank).
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    ordered = counts.orderBy(order).withColumn("_rid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered.withColumn("_pid", F.shiftrightunsigned(F.col("_rid"), 33)))
    running = ordered.withColumn(
        "_run",
        F.sum("_c").over(Window.partitionBy("_pid").orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)),
    )
    sizes = ordered.groupBy("_pid").agg(F.sum("_c").alias("_n"))
    offsets = sizes.select(
        "_pid", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_off")
    )
    out = running.join(F.broadcast(offsets), "_pid", "left").select(
        value,
        (
            F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.col("_run"), F.lit(0))
            + (F.col("_c") + F.lit(1)) / F.lit(2.0)
        ).alias(name),
    )
    return out
