"""Scores joined with metadata, the final ranking and the reports drawn from it.

The final ranking is the scored vertex table without rows titled exactly
``Unknown`` (placeholders and real games so titled; NULL titles stay), each
row labelled by influence and numbered by score, best first, id ascending on
ties.  Scores are not rescaled after the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recograph.functions.columns import influence_label, truncate_title
from recograph.operators.graph import PLACEHOLDER_TITLE, Graph, in_degrees, out_degrees
from recograph.session import average_ranks, top_k_with_position, with_position

RANKING_COLUMNS = [
    "position", "GameID", "Title", "Rank", "PageRankScore", "Influence", "Rating", "Year", "Recommendations",
]


def ranking_order() -> list:
    """Score descending, then id ascending: the total order of the ranking."""
    return [F.col("PageRankScore").desc(), F.col("GameID").asc()]


def scores_with_metadata(graph: Graph, scores: DataFrame) -> DataFrame:
    """Every scored vertex with its attributes, placeholders included."""
    return scores.join(graph.vertices, "id").select(
        F.col("id").alias("gameId"),
        F.col("title").alias("gameTitle"),
        "rank",
        "pageRankScore",
        "rating",
        "year",
        "recommendationCount",
    )


def scores_with_in_degree(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Score beside in-degree (as a double) for every vertex recommended at least once."""
    return in_degrees(edges).join(scores, "id").select(
        F.col("id").alias("gameId"), "pageRankScore", F.col("in_degree").cast("double").alias("inDegree")
    )


def drop_unknown(results: DataFrame, title: str = "gameTitle") -> DataFrame:
    """Remove rows titled exactly ``Unknown``; NULL titles stay."""
    return results.filter(~F.col(title).eqNullSafe(F.lit(PLACEHOLDER_TITLE)))


def final_ranking(results: DataFrame) -> DataFrame:
    """Ranked rows with ``position``, sorted by position, from ``scores_with_metadata`` rows."""
    kept = drop_unknown(results).select(
        F.col("gameId").alias("GameID"),
        F.col("gameTitle").alias("Title"),
        F.col("rank").alias("Rank"),
        F.col("pageRankScore").alias("PageRankScore"),
        influence_label("pageRankScore").alias("Influence"),
        F.col("rating").alias("Rating"),
        F.col("year").alias("Year"),
        F.col("recommendationCount").alias("Recommendations"),
    )
    return with_position(kept, ranking_order()).select(*RANKING_COLUMNS)


def ranking_drift(before: DataFrame, after: DataFrame, changes: DataFrame, digits: int = 9) -> DataFrame:
    """Positions and scores of two rankings side by side, with the latest change of each game.

    Games are numbered again by their scores rounded to ``digits`` decimals, so
    that the order in which Spark adds numbers up does not look like a move.
    ``changes`` are those of ``feed.latest_changes``.
    """
    def numbered(ranking: DataFrame, when: str) -> DataFrame:
        scores = ranking.select("GameID", F.col("PageRankScore").alias(f"{when}_score"))
        return with_position(scores, [F.round(f"{when}_score", digits).desc(), F.col("GameID").asc()], f"{when}_position")

    won = changes.select(
        F.col("id").alias("GameID"),
        F.when(F.col("deleted"), F.lit("delete")).otherwise(F.lit("upsert")).alias("change"),
        F.col("stamp.m").alias("msg_id"),
    )
    both = numbered(before, "old").join(numbered(after, "new"), "GameID", "full").join(won, "GameID", "left")
    return both.select(
        "GameID", "old_position", "new_position", (F.col("old_position") - F.col("new_position")).alias("position_change"),
        "old_score", "new_score", "change", "msg_id",
    )


def top_games(ranking: DataFrame, k: int = 20) -> DataFrame:
    """The rows with position 1..k."""
    return ranking.filter(F.col("position") <= int(k)).select(*RANKING_COLUMNS).orderBy("position")


def influential_games(ranking: DataFrame, min_score: float = 0.01) -> DataFrame:
    """Rows scoring strictly above ``min_score``, best first.

    Those rows are a prefix of the ranking order, so their positions already
    run 1.. without renumbering.
    """
    return ranking.filter(F.col("PageRankScore") > F.lit(float(min_score))).select(
        "position", "GameID", "Title", "PageRankScore", "Influence", "Rating"
    )


def leaderboard(ranking: DataFrame, k: int = 20, title_length: int = 55) -> DataFrame:
    """Display table of the first k rows, titles cut to ``title_length`` code points."""
    return ranking.filter(F.col("position") <= int(k)).select(
        "position",
        F.col("GameID").alias("gameId"),
        F.col("PageRankScore").alias("pageRankScore"),
        F.col("Influence").alias("influence"),
        F.col("Rating").alias("rating"),
        F.col("Recommendations").alias("recommendationCount"),
        truncate_title("Title", title_length).alias("title"),
    )


def ranking_comparison(ranking: DataFrame, k: int = 10) -> DataFrame:
    """Top k by PageRank beside top k by official rank (Rank >= 1), position by position."""
    left = ranking.filter(F.col("position") <= int(k)).select(
        "position",
        F.col("GameID").alias("pr_game_id"),
        F.col("Title").alias("pr_title"),
        F.col("PageRankScore").alias("pr_score"),
    )
    right = top_k_with_position(
        ranking.filter(F.col("Rank") >= 1), [F.col("Rank").asc(), F.col("GameID").asc()], k
    ).select(
        "position",
        F.col("GameID").alias("official_game_id"),
        F.col("Title").alias("official_title"),
        F.col("Rank").alias("official_rank"),
    )
    return left.join(right, "position", "full").orderBy("position")


def pagerank_stats(ranking: DataFrame) -> DataFrame:
    """Minimum, maximum, mean and count of the final scores (NULLs and 0 on empty input)."""
    return ranking.agg(
        F.min("PageRankScore").alias("min_score"),
        F.max("PageRankScore").alias("max_score"),
        F.avg("PageRankScore").alias("avg_score"),
        F.count(F.lit(1)).cast("long").alias("num_scores"),
    )


def rank_correlation(ranking: DataFrame) -> DataFrame:
    """Spearman correlation between official rank and PageRank over games with Rank >= 1.

    Both sides use average ranks for ties; PageRank is ranked descending so
    that agreement is positive.  NULL with fewer than two games or when
    either ranking is constant.
    """
    ranked = ranking.filter(F.col("Rank") >= 1).select("GameID", "Rank", "PageRankScore")
    by_rank = average_ranks(ranked, "Rank", ascending=True, name="x")
    by_score = average_ranks(ranked, "PageRankScore", ascending=False, name="y")
    pairs = ranked.join(by_rank, "Rank").join(by_score, "PageRankScore")
    stats = pairs.agg(
        F.count(F.lit(1)).cast("long").alias("num_games"),
        F.corr("x", "y").alias("r"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
    )
    ok = (F.col("num_games") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return stats.select("num_games", F.when(ok, F.col("r")).alias("spearman"))


def influence_sources(ranking: DataFrame, scores: DataFrame, edges: DataFrame, k: int = 5) -> DataFrame:
    """Per ranked game, the ``k`` recommending games that pass it most of its score.

    ``scores`` (id, pageRankScore) covers every vertex.  A source passes on
    85% of its score, divided over all its edges.  ``share`` is a source's
    part of all that the game receives.  Amounts are compared to nine
    decimals, so that float noise doesn't order equal ones.
    """
    out = out_degrees(edges).select(F.col("id").alias("src"), "out_degree")
    each = scores.select(F.col("id").alias("src"), "pageRankScore").join(out, "src").select(
        "src", (F.lit(0.85) * F.col("pageRankScore") / F.col("out_degree")).alias("each")
    )
    links = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times")).join(ranking.select(F.col("GameID").alias("dst")), "dst")
    passed = links.join(each, "src").select(F.col("dst").alias("GameID"), F.col("src").alias("source_id"), (F.col("times") * F.col("each")).alias("passed"))
    position = F.row_number().over(Window.partitionBy("GameID").orderBy(F.round("passed", 9).desc(), "source_id"))
    best = passed.withColumn("position", position).where(F.col("position") <= k)
    # The total comes from an aggregation of its own, which keeps a much recommended game's sources out of one task.
    total = passed.groupBy("GameID").agg(F.sum("passed").alias("total"))
    return best.join(total, "GameID").select("GameID", "position", "source_id", "passed", (F.col("passed") / F.col("total")).alias("share"))
