"""How many different games an audience likes, from summaries that later deliveries are added to.

A summary holds one small sketch of distinct ids for each tag, year and rating
category.  Sketches of any groups can be merged without counting an id twice,
so subtotals and further deliveries need no look back at earlier rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["type_id", "year", "rating_category"]
#: Registers of a sketch as a power of two: a standard error of about 1.2%.
_REGISTERS = 13


def reach_summary(enriched: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Sketches of the games and of the ids they list, for each tag, year and rating category of enriched rows.

    Under a NULL ``type_id`` stand all rows, with tags or without.  Equal
    groups are reduced to one sketch before they are shuffled.
    """
    columns = ["id", "year", F.col("ratingCategory").alias("rating_category"), "fans_liked"]
    tagged = [
        enriched.select(F.lit(kind).alias("kind"), F.explode(F.array_distinct(f"{column}.id")).alias("type_id"), *columns)
        for column, kind in (("categories", "category"), ("mechanics", "mechanic"))
    ]
    tagged = tagged[0].unionByName(tagged[1]).join(taxonomy.select("kind", "type_id"), ["kind", "type_id"], "left_semi").drop("kind")
    rows = tagged.unionByName(enriched.select(F.lit(None).cast("long").alias("type_id"), *columns))
    liked = rows.select("id", "type_id", "year", "rating_category", F.explode_outer("fans_liked").alias("liked"))
    return liked.groupBy(*GROUP).agg(
        F.hll_sketch_agg("id", _REGISTERS).alias("games"), F.hll_sketch_agg("liked", _REGISTERS).alias("liked")
    )


def merged_summaries(*summaries: DataFrame) -> DataFrame:
    """One summary of several deliveries."""
    both = functools.reduce(DataFrame.unionByName, summaries)
    return both.groupBy(*GROUP).agg(F.hll_union_agg("games").alias("games"), F.hll_union_agg("liked").alias("liked"))


def audience_reach(summary: DataFrame) -> DataFrame:
    """Estimated numbers of games and of liked games by any of tag, year and rating category, all subtotals included.

    ``by_tag``, ``by_year`` and ``by_rating`` tell what a row is grouped by.
    """
    by = {"by_tag": "type_id", "by_year": "year", "by_rating": "rating_category"}
    totals = summary.cube(*GROUP).agg(
        *[(F.grouping(c) == 0).alias(n) for n, c in by.items()],
        F.hll_sketch_estimate(F.hll_union_agg("games")).alias("approx_games"),
        F.hll_sketch_estimate(F.hll_union_agg("liked")).alias("approx_liked"),
    )
    return totals.where("NOT by_tag OR type_id IS NOT NULL").select(*by, *GROUP, "approx_games", "approx_liked")
