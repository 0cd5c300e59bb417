"""Category and mechanic tags: counts, name issues and influence by tag.

Tags are matched to the taxonomy by (kind, id); names are only compared,
never used to match.  The taxonomy is a small table, but nothing here
assumes so: it is joined, not broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.functions.columns import normalize_name


def tag_occurrences(catalog: DataFrame) -> DataFrame:
    """Every tag element of every row: (id, kind, type_id, raw_name)."""
    cats = catalog.select("id", F.lit("category").alias("kind"), F.explode("categories").alias("t"))
    mechs = catalog.select("id", F.lit("mechanic").alias("kind"), F.explode("mechanics").alias("t"))
    return cats.unionByName(mechs).select(
        "id", "kind", F.col("t.id").alias("type_id"), F.col("t.name").alias("raw_name")
    )


def tag_counts(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Distinct games per taxonomy tag (by id and kind), 0 for unused tags."""
    tagged = (
        tag_occurrences(catalog)
        .filter(F.col("id").isNotNull() & F.col("type_id").isNotNull())
        .select("kind", "type_id", "id")
        .distinct()
    )
    counts = tagged.groupBy("kind", "type_id").agg(F.count(F.lit(1)).alias("num_games"))
    return taxonomy.join(counts, ["kind", "type_id"], "left").select(
        "kind", "type_id", "name", F.coalesce("num_games", F.lit(0)).cast("long").alias("num_games")
    )


def tag_name_issues(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Raw tag names that differ from the canonical name of their (kind, id), with counts.

    ``normalized_match`` compares after NFC, trimming, white-space collapsing
    and case folding; the normalisation runs once per distinct name.
    """
    occ = tag_occurrences(catalog).join(
        taxonomy.select("kind", "type_id", F.col("name").alias("canonical_name")), ["kind", "type_id"]
    )
    diff = occ.filter(~F.col("raw_name").eqNullSafe(F.col("canonical_name")))
    grouped = diff.groupBy("kind", "type_id", "raw_name", "canonical_name").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences")
    )
    match = F.when(
        F.col("raw_name").isNull(), F.lit(False)
    ).otherwise(normalize_name(F.col("raw_name")) == normalize_name(F.col("canonical_name")))
    return grouped.select("kind", "type_id", "raw_name", "canonical_name", "occurrences",
                          F.coalesce(match, F.lit(False)).alias("normalized_match"))


def tag_influence(chosen: DataFrame, ranking: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per taxonomy tag: ranked games carrying it, their mean and best score, and the top game.

    ``chosen``: one catalogue row per id (its tags); ``ranking``: rows of the
    final ranking (GameID, PageRankScore).
    """
    tagged = (
        tag_occurrences(chosen).filter(F.col("type_id").isNotNull())
        .select("kind", "type_id", F.col("id").alias("GameID")).distinct()
    )
    scored = tagged.join(ranking.select("GameID", "PageRankScore"), "GameID")
    per_tag = scored.groupBy("kind", "type_id").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.avg("PageRankScore").alias("avg_score"),
        F.max("PageRankScore").alias("max_score"),
        F.max(F.struct(F.col("PageRankScore"), (-F.col("GameID")).alias("neg"))).alias("best"),
    )
    return taxonomy.join(per_tag, ["kind", "type_id"], "left").select(
        "kind", "type_id", "name",
        F.coalesce("num_games", F.lit(0)).cast("long").alias("num_games"),
        "avg_score", "max_score",
        (-F.col("best.neg")).cast("long").alias("top_game_id"),
    )


def tag_cooccurrence(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Pairs of taxonomy tags that games carry together, with support and Jaccard similarity.

    Tags are matched by (kind, id), and each game counts once per tag.  A
    game has few tags, so the pairs within games stay few.
    """
    tagged = (
        tag_occurrences(catalog).filter(F.col("id").isNotNull())
        .join(taxonomy.select("kind", "type_id"), ["kind", "type_id"], "left_semi")
        .select("id", "type_id").distinct()
    )
    counts = tagged.groupBy("type_id").agg(F.count(F.lit(1)).alias("games"))
    named = taxonomy.select("type_id", "kind", "name").join(counts, "type_id")
    side = lambda s: named.select(*[F.col(c).alias(f"{c}_{s}") for c in named.columns])
    pairs = tagged.select("id", F.col("type_id").alias("type_id_a")).join(tagged.select("id", F.col("type_id").alias("type_id_b")), "id")
    support = pairs.filter("type_id_a < type_id_b").groupBy("type_id_a", "type_id_b").agg(F.count(F.lit(1)).alias("support"))
    return support.join(side("a"), "type_id_a").join(side("b"), "type_id_b").select(
        "type_id_a", "kind_a", "name_a", "type_id_b", "kind_b", "name_b", "support",
        (F.col("support") / (F.col("games_a") + F.col("games_b") - F.col("support"))).alias("jaccard"),
    )
