"""Item-to-item similarity over fans-also-liked sets.

Each game's set is the distinct non-NULL ids of its lists over all its rows.
Pair counting prunes to items that can reach the support first (A-priori),
so pairs are only formed among frequent items inside one game's set, whose
size is bounded by list length.  Near-duplicate sets are found with MinHash
and banding (r hashes per band), so a bucket holds only sets that agree on
r minimum hashes; every candidate pair is then checked with the exact
Jaccard similarity.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recograph.operators.graph import distinct_edges
from recograph.session import cut_lineage


def liked_sets(catalog: DataFrame, drop_self: bool = True) -> DataFrame:
    """(id, items): distinct non-NULL liked ids per non-NULL id, over all its rows."""
    el = catalog.filter(F.col("id").isNotNull()).select("id", F.explode("fans_liked").alias("item"))
    el = el.filter(F.col("item").isNotNull())
    if drop_self:
        el = el.filter(F.col("item") != F.col("id"))
    return el.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))


def co_liked_pairs(catalog: DataFrame, min_support: int = 20) -> DataFrame:
    """Pairs x < y found together in at least ``min_support`` games' sets."""
    el = (
        catalog.filter(F.col("id").isNotNull())
        .select("id", F.explode("fans_liked").alias("item"))
        .filter(F.col("item").isNotNull() & (F.col("item") != F.col("id")))
        .distinct()
    )
    support = el.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= int(min_support))
    frequent = el.join(support.select("item"), "item", "left_semi")
    a = frequent.select("id", F.col("item").alias("x"))
    b = frequent.select("id", F.col("item").alias("y"))
    pairs = a.join(b, "id").filter(F.col("x") < F.col("y"))
    counted = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).cast("long").alias("support"))
    return counted.filter(F.col("support") >= int(min_support))


def minhash_signatures(sets: DataFrame, bands: int, rows: int, seed: int = 7) -> DataFrame:
    """(id, band, key): one bucket key per band, from ``rows`` min-hashes each.

    Each set is exploded once, every element is hashed by all ``bands *
    rows`` hash functions as plain columns, and the minima per id
    come from one aggregation, which Spark combines on the map side.
    """
    hashes = range(bands * rows)
    elements = sets.select("id", F.explode("items").alias("x"))
    hashed = elements.select(
        "id",
        *[F.xxhash64(F.lit(seed), F.lit(i), F.col("x")).alias(f"h{i}") for i in hashes],
    )
    mins = hashed.groupBy("id").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in hashes])
    keys = [F.xxhash64(*[F.col(f"h{b * rows + j}") for j in range(rows)]) for b in range(bands)]
    return mins.select("id", F.posexplode(F.array(*keys)).alias("band", "key"))


def jaccard(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact Jaccard similarity of each (x, y) pair's sets."""
    sx = sets.select(F.col("id").alias("x"), F.col("items").alias("ix"))
    sy = sets.select(F.col("id").alias("y"), F.col("items").alias("iy"))
    j = pairs.join(sx, "x").join(sy, "y")
    inter = F.size(F.array_intersect("ix", "iy"))
    union = F.size(F.array_union("ix", "iy"))
    return j.select("x", "y", (inter / union).alias("jaccard"))


def similar_games(catalog: DataFrame, threshold: float = 0.4, bands: int = 24, rows: int = 3) -> DataFrame:
    """Pairs x < y whose liked sets have exact Jaccard >= ``threshold``, found by MinHash banding.

    With ``bands`` bands of ``rows`` hashes, a pair of similarity s becomes a
    candidate with probability 1 - (1 - s^rows)^bands (about 0.995 at 0.6 for
    the defaults).  Empty sets never match.
    """
    sets = liked_sets(catalog, drop_self=False).filter(F.size("items") > 0)
    sig = minhash_signatures(sets, bands, rows)
    a = sig.select(F.col("id").alias("x"), "band", "key")
    b = sig.select(F.col("id").alias("y"), "band", "key")
    cand = a.join(b, ["band", "key"]).filter(F.col("x") < F.col("y")).select("x", "y").distinct()
    return jaccard(sets, cand).filter(F.col("jaccard") >= float(threshold))


#: Paths that one task counts, some 250 MB in memory.
PATHS_PER_TASK = 1_000_000
#: Longest part of a list that travels as one row.
LIST_PART = 1_000


def two_hop_recommendations(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each game, the k strongest ids two hops away that it does not already recommend.

    paths = number of distinct middle vertices; ties by candidate id.  The
    lists of a game's neighbours travel to it whole, beside its own list, and
    become single paths only where they are counted, so the shuffle grows with
    the lists and not with one row per path.  The join is on the middle
    vertex; a heavily recommended one is split across tasks by adaptive
    skew-join handling.
    """
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("src")) / LIST_PART)
    d = distinct_edges(edges).withColumn("part", F.pmod(F.xxhash64("dst"), parts))
    lists = cut_lineage(d.groupBy("src", "part").agg(F.collect_list("dst").alias("items")).drop("part"))
    first = lists.select(F.col("src").alias("a"), F.explode("items").alias("b"))
    onward = first.join(lists.select(F.col("src").alias("b"), "items"), "b").select("a", "items", F.lit(False).alias("known"))
    own = lists.select(F.col("src").alias("a"), "items", F.lit(True).alias("known"))

    n = lists.agg(F.sum(F.size("items")).alias("edges"), F.count_distinct("src").alias("sources")).first()
    paths = (n["edges"] or 0) ** 2 // max(1, n["sources"])
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, -(-paths // PATHS_PER_TASK))
    met = onward.unionByName(own).repartition(tasks, "a").select("a", F.explode("items").alias("c"), "known")
    counted = met.filter(F.col("a") != F.col("c")).groupBy("a", "c").agg(
        F.count(F.lit(1)).cast("long").alias("paths"), F.max("known").alias("known")
    )
    w = Window.partitionBy("a").orderBy(F.col("paths").desc(), F.col("c").asc())
    top = counted.filter(~F.col("known")).withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= int(k))
    return top.select(F.col("a").alias("id"), "position", F.col("c").alias("candidate"), "paths")
