"""Choosing documents so that a corpus meets target weights per domain, language and source.

The sources form a tree: domains, their languages, the sources of each.  A
budget of tokens enters at the root and is divided among the children of each
node by weight.  A child can take no more than its documents hold in the
allowed number of epochs; what it can't take goes to its siblings, and only
when the whole family is full to the relatives further up.

Each leaf then reads its documents in a seeded order, another one in each
epoch, until its budget is spent.  Everything is DataFrame operations: sums
per leaf, windows over the tree's nodes, and for the documents a histogram of
the seeded order, so that no step sorts or holds all documents of one source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recograph.llm.frames import saved

BINS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, split at white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """The weight of a node among its siblings; names without an entry weigh 1."""
    weight = F.lit(1.0)
    for name, value in weights.items():
        weight = F.when(F.col(level) == F.lit(name), F.lit(float(value))).otherwise(weight)
    return weight


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: Column, epochs: int) -> DataFrame:
    """Divide ``total`` tokens over the tree whose leaves are given with their ``tokens``.

    Adds ``budget`` to each leaf.  Siblings are filled like connected basins:
    each gets its weight times a common level, or all it can hold if that is
    less.  Sorted by capacity per weight, the full ones come first, so running
    sums over the siblings give the level.
    """
    # One column for all names of a path: null names and names with any character stay apart.
    tree = leaves.withColumn("_room", F.col("tokens") * F.lit(float(epochs)))
    path = lambda depth: F.to_json(F.array(*[F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null")) for c in levels[:depth]]))
    given = leaves.groupBy().agg(F.least(total.cast("double"), F.sum("tokens") * F.lit(float(epochs))).alias("_given"))
    above = given.withColumn("_above", F.to_json(F.array().cast("array<string>")))
    for depth, level in enumerate(levels, 1):
        nodes = (
            tree.groupBy(path(depth - 1).alias("_above") if depth > 1 else F.to_json(F.array().cast("array<string>")).alias("_above"), path(depth).alias("_node"), F.col(level).alias(level))
            .agg(F.sum("_room").alias("_room"))
            .withColumn("_weight", F.greatest(_weight(level, weights.get(level, {})), F.lit(0.0)))
            .join(above, "_above")
        )
        # A weight of zero takes tokens only when all others are full; a tiny weight says so.
        nodes = nodes.withColumn("_weight", F.greatest("_weight", F.lit(1e-12))).withColumn("_level", F.col("_room") / F.col("_weight"))
        order = Window.partitionBy("_above").orderBy("_level", "_node")
        earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        full = F.coalesce(F.sum("_room").over(earlier), F.lit(0.0))
        rest = F.sum("_weight").over(later)
        nodes = (
            nodes.withColumn("_full", full).withColumn("_rest", rest)
            .withColumn("_fits", F.col("_full") + F.col("_level") * F.col("_rest") <= F.col("_given"))
            # The level is set by the first child that doesn't fill up; those after it share it.
            .withColumn("_common", F.min(F.when(~F.col("_fits"), F.struct("_level", "_node", ((F.col("_given") - F.col("_full")) / F.col("_rest")).alias("at")))).over(Window.partitionBy("_above")))
            .withColumn("_given", F.when(F.col("_fits"), F.col("_room")).otherwise(F.least(F.col("_room"), F.col("_weight") * F.col("_common.at"))))
        )
        above = nodes.select(F.col("_node").alias("_above"), "_given")
    return tree.withColumn("_above", path(len(levels))).join(above, "_above").select(
        *levels, "tokens", F.round("_given").cast("long").alias("budget")
    )


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    share: float = 0.5,
    epochs: int = 4,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents to train on: one row per document and epoch in which it is read.

    ``levels`` names the tree's levels from the top and says how to compute
    each from a document; ``weights`` gives the weights of names per level (1
    if absent).  ``share`` is the budget as a share of all tokens; tokens are
    words here.  Columns: ``id``, the levels, ``epoch`` (from 0) and
    ``n_tokens``.  In its last epoch a leaf reads documents as long as they
    start within its budget, so it goes over by less than one document.

    Null names are a node of their own, null texts have no tokens and are read
    where their turn comes, and rows that repeat an id have their turn
    together.  An empty table gives an empty result.
    """
    names = list(levels)
    rows = saved(docs.select(
        F.col(id_column).alias("id"), *[c.cast("string").alias(n) for n, c in levels.items()], word_count(F.col(text_column)).alias("n_tokens")
    ), "words")
    leaves = saved(rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")), "leaves")
    all_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = saved(
        budgets(leaves, names, weights, F.lit(all_tokens * float(share)), epochs)
        .withColumn("_whole", F.least(F.lit(epochs), F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(F.lit(1))).cast("int"))
        .withColumn("_left", F.greatest(F.lit(0), F.col("budget") - F.col("_whole") * F.col("tokens"))),
        "budgets",
    )
    same_leaf = lambda a, b: [a[n].eqNullSafe(b[n]) for n in names]

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select(*[F.col(n).alias(f"_r_{n}") for n in names], *[c for c in right.columns if c not in names])
        return left.join(right, [left[n].eqNullSafe(right[f"_r_{n}"]) for n in names]).drop(*[f"_r_{n}" for n in names])

    turns = joined(rows, plan.select(*names, "_whole", "_left"))
    turn = F.xxhash64(F.lit(seed), F.col("_whole"), F.col("id"))
    turns = turns.withColumn("_turn", turn).withColumn("_bin", F.pmod(F.shiftright("_turn", 20), F.lit(BINS)).cast("int"))

    # The last epoch reads whole bins, then part of the bin in which the budget ends.
    bins = turns.where("_left > 0").groupBy(*names, "_bin").agg(F.sum("n_tokens").alias("_sum"), F.first("_left").alias("_left"))
    running = Window.partitionBy(*names).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_before", F.coalesce(F.sum("_sum").over(running), F.lit(0)))
    last = saved(
        bins.where("_before < _left").groupBy(*names).agg(F.max(F.struct("_bin", "_before")).alias("_last")).select(*names, "_last.*")
        .withColumnsRenamed({"_bin": "_last_bin", "_before": "_last_before"}),
        "last-bins",
    )
    partial = joined(turns.where("_left > 0"), last).where("_bin <= _last_bin")
    whole_bins = partial.where("_bin < _last_bin")
    # Rows of one id have their turn together: what was read before it is the sum so far less their own.
    so_far = Window.partitionBy(*names).orderBy("_turn", "id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    together = Window.partitionBy(*names, "_turn", "id")
    ending = (
        partial.where("_bin = _last_bin")
        .withColumn("_until", F.sum("n_tokens").over(so_far) - F.sum("n_tokens").over(together))
        .where(F.col("_until") + F.col("_last_before") < F.col("_left"))
    )
    columns = ["id", *names, "epoch", "n_tokens"]
    whole = turns.where("_whole > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_whole") - 1)))
    rest = whole_bins.unionByName(ending.drop("_until")).withColumn("epoch", F.col("_whole"))
    return whole.select(*columns).unionByName(rest.select(*columns))
