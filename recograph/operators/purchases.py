"""'Fans also liked' lists made from purchases, for shops whose pages carry no such lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recograph.session import cut_lineage

#: Pairs of items that one task counts, some 250 MB in memory.
PAIRS_PER_TASK = 1_000_000


def purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (buyer, item) pairs of order lines that belong to an order; rows with NULLs don't count."""
    bought = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"])
    return bought.select(F.col("o_custkey").alias("buyer"), F.col("l_partkey").alias("item")).dropna().distinct()


def also_bought(bought: DataFrame, length: int = 28, min_shared: int = 2, most_items: int = 1000) -> DataFrame:
    """Per item, the other items that most of its buyers bought too.

    ``bought``: distinct (buyer, item).  Returns ``id`` and ``fans_liked``, an
    array of the first ``length`` (liked_id, shared) by shared buyers
    descending, then id; partners with under ``min_shared`` shared buyers and
    items without partners are left out.

    Pairs are formed within buyers of at most ``most_items`` items.  A reseller
    who bought a million items would make 10^12 pairs, so bigger buyers are
    counted by group instead: items that the same big buyers bought share as
    many big buyers with any other item.  Of a group's items that no smaller
    buyer links to an item, only the first ``length`` by id can get into its
    list.  Results are the same for any ``most_items``.
    """
    bought = cut_lineage(bought.select("buyer", "item"))
    big = bought.groupBy("buyer").count().filter(F.col("count") > most_items).select("buyer")
    big = cut_lineage(big)
    small = bought.join(big, "buyer", "left_anti")
    only_small = big.isEmpty()
    # Big buyers may add to pairs that few others share.
    shared = _bought_together(small, min_shared if only_small else 1)
    if not only_small:
        shared = _with_big_buyers(shared, bought.join(big, "buyer", "left_semi"), length, min_shared)
    both = shared.filter(F.col("shared") >= min_shared).select(
        F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("liked_id")), F.struct(F.col("b").alias("id"), F.col("a").alias("liked_id")))).alias("p"), "shared"
    ).select("p.*", "shared")
    position = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("shared"), "liked_id"))
    best = both.withColumn("position", position).filter(F.col("position") <= length)
    ordered = F.sort_array(F.collect_list(F.struct("position", "liked_id", "shared")))
    return best.groupBy("id").agg(ordered.alias("found")).select(
        "id", F.transform("found", lambda x: F.struct(x["liked_id"].alias("liked_id"), x["shared"].alias("shared"))).alias("fans_liked")
    )


def _bought_together(bought: DataFrame, least: int) -> DataFrame:
    """(a, b, shared) for items a < b that at least ``least`` buyers share.

    Items with fewer buyers are dropped first.  Each buyer then sends to every
    item the list of their items with more buyers, and these become single
    pairs only where they are counted.  So the shuffle holds lists instead of a
    row per pair, the items bought most get the shortest lists, and more pairs
    mean more tasks, not larger ones.
    """
    often = bought.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items")
    baskets = cut_lineage(bought.dropna().join(often, "item").groupBy("buyer").agg(rarest_first).select(F.col("items.item").alias("items")))
    size = F.size("items").cast("long")
    pairs = int(baskets.agg(F.sum(size * (size - 1))).first()[0] or 0) // 2
    tasks = max(bought.sparkSession.sparkContext.defaultParallelism, -(-pairs // PAIRS_PER_TASK))
    sent = baskets.select("items", F.posexplode("items").alias("at", "one")).select("one", F.expr("slice(items, at + 2, size(items))").alias("others"))
    met = sent.filter(F.size("others") > 0).repartition(tasks, "one").select("one", F.explode("others").alias("other")).filter("one != other")
    counted = met.groupBy("one", "other").agg(F.count(F.lit(1)).alias("shared")).filter(F.col("shared") >= least)
    return counted.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), "shared")


def _with_big_buyers(shared: DataFrame, bought: DataFrame, length: int, min_shared: int) -> DataFrame:
    """Add the buyers in ``bought`` to the pairs ``a < b``, and the pairs that only they make and a list can hold."""
    buyers = bought.groupBy("item").agg(F.sort_array(F.collect_list("buyer")).alias("buyers"))
    grouped = cut_lineage(buyers.select("item", F.xxhash64("buyers").alias("grp"), "buyers"))
    members = grouped.select("grp", "buyers").dropDuplicates(["grp"]).select("grp", F.explode("buyers").alias("buyer"))
    common = members.withColumnRenamed("grp", "ga").join(members.withColumnRenamed("grp", "gb"), "buyer")
    common = cut_lineage(common.groupBy("ga", "gb").agg(F.count(F.lit(1)).alias("more")))

    group_a, group_b = (grouped.select(F.col("item").alias(x), F.col("grp").alias(f"g{x}")) for x in "ab")
    linked = shared.join(group_a, "a", "left").join(group_b, "b", "left").join(common, ["ga", "gb"], "left")
    linked = linked.select("a", "b", (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared"))

    # One more than a list holds, as an item may be among the first of its own group.
    place = F.row_number().over(Window.partitionBy("gb").orderBy("b"))
    first = group_b.withColumn("place", place).filter(F.col("place") <= length + 1).drop("place")
    others = group_a.join(common.filter(F.col("more") >= min_shared), "ga").join(first, "gb").filter("a != b")
    others = others.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.col("more").alias("shared"))
    return linked.unionByName(others).groupBy("a", "b").agg(F.max("shared").alias("shared"))


def recommendations(bought: DataFrame, lists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items to offer each buyer: those that stand in the lists of their items and that they haven't bought.

    ``bought``: distinct (buyer, item); ``lists`` comes from ``also_bought``.
    An item's score sums its shared buyers over all lists it stands in.
    Returns (buyer, position, item, score).
    """
    listed = lists.select(F.col("id").alias("item"), F.explode("fans_liked").alias("liked"))
    scores = bought.join(listed, "item").groupBy("buyer", F.col("liked.liked_id").alias("item")).agg(F.sum("liked.shared").alias("score"))
    new = scores.join(bought, ["buyer", "item"], "left_anti")
    position = F.row_number().over(Window.partitionBy("buyer").orderBy(F.desc("score"), "item"))
    return new.withColumn("position", position).where(F.col("position") <= k).select("buyer", "position", "item", "score")
