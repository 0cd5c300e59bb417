"""Connected groups of linked ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.llm.frames import saved


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))


def _rewired(links: DataFrame, keep_low: bool) -> DataFrame:
    """One star step: the neighbours of each node are linked to the smallest of them."""
    if keep_low:
        near = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    else:
        near = links.select(F.explode(F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("near")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("near")),
        )).alias("_n")).select("_n.*")
    least = near.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    both = near.join(least, "node")
    if keep_low:
        moved = both.select(F.explode(F.array("node", "near")).alias("a"), F.col("least").alias("b"))
    else:
        moved = both.where(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("least").alias("b"))
    return _turned(moved.where(F.col("a") != F.col("b"))).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (columns ``a`` and ``b``, both long): the smallest id it reaches.

    Returns one row (``node``, ``root``) per id that has a link to another id.
    Links with a null end are ignored.  Each round halves the longest chains,
    so the number of rounds follows the logarithm of a group's diameter, and
    every step is a grouped minimum or a join that Spark can split when one
    node has most of the links.
    """
    links = _turned(links.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))).distinct()
    links = saved(links, "links")
    mark = F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("s"))
    before = links.agg(mark.alias("m")).first()["m"]
    while before["n"]:
        links = saved(_rewired(_rewired(links, keep_low=False), keep_low=True), "links")
        now = links.agg(mark.alias("m")).first()["m"]
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
