"""Catalogue operators: flatten, validate, enrich, deduplicate, summarise.

The flat catalogue has fourteen typed columns (``CATALOG_COLUMNS``); every
later step reads it.  Nothing here shuffles except the summaries and the
per-id deduplication, which aggregate with map-side partial aggregation so
that an id repeated on a third of all rows costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recograph.functions.columns import (
    avg_play_time,
    player_range,
    rating_category,
    recommendation_count,
    safe_cast,
)
from recograph.sources.catalog import TAG

CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("minplayers", T.IntegerType()),
    T.StructField("maxplayers", T.IntegerType()),
    T.StructField("minplaytime", T.IntegerType()),
    T.StructField("maxplaytime", T.IntegerType()),
    T.StructField("minage", T.IntegerType()),
    T.StructField("rating_value", T.DoubleType()),
    T.StructField("num_reviews", T.LongType()),
    T.StructField("fans_liked", T.ArrayType(T.LongType())),
    T.StructField("categories", T.ArrayType(TAG)),
    T.StructField("mechanics", T.ArrayType(TAG)),
])
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

# Where each flat column lives in the nested record.
RECORD_PATHS = {
    "id": ("id",),
    "title": ("title",),
    "year": ("year",),
    "rank": ("rank",),
    "minplayers": ("minplayers",),
    "maxplayers": ("maxplayers",),
    "minplaytime": ("minplaytime",),
    "maxplaytime": ("maxplaytime",),
    "minage": ("minage",),
    "rating_value": ("rating", "rating"),
    "num_reviews": ("rating", "num_of_reviews"),
    "fans_liked": ("recommendations", "fans_liked"),
    "categories": ("types", "categories"),
    "mechanics": ("types", "mechanics"),
}

REQUIRED_COLUMNS = ["id", "title", "year", "rank", "rating_value", "fans_liked"]


def _lookup(schema: T.StructType, path: tuple[str, ...]) -> T.DataType | None:
    dt: T.DataType = schema
    for name in path:
        if not isinstance(dt, T.StructType) or name not in dt.fieldNames():
            return None
        dt = dt[name].dataType
    return dt


def flatten_catalog(records: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Nested catalogue records to the fourteen typed catalogue columns.

    One row per input row; repeats are kept.  A NULL parent struct gives NULL
    children, text is kept exactly, other fields are dropped.  Leaves that
    arrive as text are converted (``"12.7"`` to 12 for integers); values that
    do not convert become NULL.  A path absent from the input schema gives a
    NULL column, so ``validate_catalog`` can report it.  ``keep`` names
    input columns carried through in front of the catalogue columns.
    """
    cols = []
    for field in CATALOG_SCHEMA.fields:
        path = RECORD_PATHS[field.name]
        source = _lookup(records.schema, path)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c: Column = F.col(path[0])
        for name in path[1:]:
            c = c.getField(name)
        cols.append(safe_cast(c, source, field.dataType).alias(field.name))
    return records.select(*[F.col(k) for k in keep], *cols)


def validate_catalog(catalog: DataFrame, required: list[str] | None = None) -> DataFrame:
    """One-row report: ``is_valid``, ``row_count``, ``missing_columns``, ``message``.

    A required column is missing when it is absent or NULL on every row.
    Values are not otherwise checked.  One aggregation pass over the input.
    """
    required = list(required or REQUIRED_COLUMNS)
    present = [c for c in required if c in catalog.columns]
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count(F.col(c)).alias(f"_n_{c}") for c in present]
    counts = catalog.agg(*aggs)
    flags = [
        F.when(F.lit(True) if c not in present else (F.col(f"_n_{c}") == 0), F.lit(c))
        for c in required
    ]
    missing = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    out = counts.select(F.col("row_count").cast("long").alias("row_count"), missing.alias("missing_columns"))
    valid = (F.col("row_count") > 0) & (F.size("missing_columns") == 0)
    message = (
        F.when(F.size("missing_columns") > 0,
               F.concat(F.lit("missing required columns: "), F.array_join("missing_columns", ", ")))
        .when(F.col("row_count") == 0, F.lit("the catalogue is empty"))
        .otherwise(F.concat(F.lit("valid catalogue with "), F.col("row_count").cast("string"), F.lit(" rows")))
    )
    return out.select(valid.alias("is_valid"), "row_count", "missing_columns", message.alias("message"))


def enrich_catalog(catalog: DataFrame) -> DataFrame:
    """Append ``avgPlayTime``, ``playerRange``, ``recommendationCount`` and ``ratingCategory``."""
    return catalog.withColumns({
        "avgPlayTime": avg_play_time("minplaytime", "maxplaytime"),
        "playerRange": player_range("minplayers", "maxplayers"),
        "recommendationCount": recommendation_count("fans_liked"),
        "ratingCategory": rating_category("rating_value"),
    })


def catalog_stats(enriched: DataFrame) -> DataFrame:
    """One row: game count, mean rating, mean list length (-1 for NULL lists included), year range."""
    return enriched.agg(
        F.count("id").cast("long").alias("total_games"),
        F.avg("rating_value").alias("avg_rating"),
        F.avg(F.col("recommendationCount").cast("double")).alias("avg_recommendations"),
        F.min("year").cast("int").alias("earliest_year"),
        F.max("year").cast("int").alias("latest_year"),
    )


def chosen_row_key(num_reviews: Column, rank: Column, title: Column) -> list[Column]:
    """Sort key of "the chosen row" among rows sharing an id, smallest first.

    Most reviews first (NULL counts as fewest), then lowest rank (NULL last),
    then smallest title (NULL last).
    """
    return [
        num_reviews.isNull().cast("int").alias("_k0"),
        (-num_reviews).alias("_k1"),
        rank.isNull().cast("int").alias("_k2"),
        rank.alias("_k3"),
        title.isNull().cast("int").alias("_k4"),
        title.alias("_k5"),
    ]


def dedup_catalog(catalog: DataFrame, columns: list[str] | None = None, copies: bool = True) -> DataFrame:
    """One row per non-NULL id: the chosen row's ``columns`` plus ``copies``.

    Rows that are still tied after ``chosen_row_key`` go by the longest list.
    The choice is a ``min`` over a struct of (sort key, payload), which Spark
    aggregates partially on the map side, so a hot id is reduced before it is
    shuffled.  The payload is part of the struct, which makes the choice
    among fully tied rows deterministic.
    """
    columns = [c for c in (columns or CATALOG_COLUMNS) if c != "id"]
    key = chosen_row_key(F.col("num_reviews"), F.col("rank"), F.col("title"))
    if "fans_liked" in catalog.columns:
        key.append((-recommendation_count("fans_liked")).alias("_k6"))
    best = F.min(F.struct(*key, *[F.col(c) for c in columns])).alias("_best")
    aggs = [best]
    if copies:
        aggs.append(F.count(F.lit(1)).cast("long").alias("copies"))
    out = catalog.filter(F.col("id").isNotNull()).groupBy("id").agg(*aggs)
    return out.select("id", *[F.col("_best").getField(c).alias(c) for c in columns], *(["copies"] if copies else []))


def quality_report(records: DataFrame, placeholder_ids: DataFrame) -> DataFrame:
    """Counts of every kind of dirt that changes the graph or the ranking.

    ``records`` are the nested rows, since a missing struct and a struct of
    missing values are different rows; ``placeholder_ids`` is the frame of placeholder vertices of the graph.
    One aggregation pass over the catalogue, plus scalar subqueries for the
    distinct-row and placeholder counts.
    """
    catalog, fl = flatten_catalog(records), F.col("fans_liked")
    non_null = F.filter(fl, lambda x: x.isNotNull())
    row_level = catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("id").alias("_id_rows"),
        F.count(F.when(fl.isNull(), 1)).alias("null_lists"),
        F.count(F.when(F.size(fl) == 0, 1)).alias("empty_lists"),
        F.coalesce(F.sum(F.size(F.filter(fl, lambda x: x.isNull()))), F.lit(0)).alias("null_elements"),
        F.coalesce(F.sum(F.size(F.filter(fl, lambda x: x == F.col("id")))), F.lit(0)).alias("self_loop_elements"),
        F.coalesce(F.sum(F.size(non_null) - F.size(F.array_distinct(non_null))), F.lit(0)).alias("repeated_elements"),
        F.count(F.when(F.col("title") == F.lit("Unknown"), 1)).alias("unknown_titles"),
        F.count(F.when(F.col("minplayers") > F.col("maxplayers"), 1)).alias("inverted_players"),
    )
    distinct_rows = records.distinct().agg(F.count(F.lit(1))).scalar()
    placeholders = placeholder_ids.agg(F.count(F.lit(1))).scalar()
    return row_level.select(
        F.col("rows").cast("long").alias("rows"),
        F.col("null_ids").cast("long").alias("null_ids"),
        F.col("distinct_ids").cast("long").alias("distinct_ids"),
        (F.col("_id_rows") - F.col("distinct_ids")).cast("long").alias("repeated_id_rows"),
        (F.col("rows") - distinct_rows).cast("long").alias("exact_duplicate_rows"),
        F.col("null_lists").cast("long").alias("null_lists"),
        F.col("empty_lists").cast("long").alias("empty_lists"),
        F.col("null_elements").cast("long").alias("null_elements"),
        F.col("self_loop_elements").cast("long").alias("self_loop_elements"),
        F.col("repeated_elements").cast("long").alias("repeated_elements"),
        F.lit(placeholders).cast("long").alias("placeholder_ids"),
        F.col("unknown_titles").cast("long").alias("unknown_titles"),
        F.col("inverted_players").cast("long").alias("inverted_players"),
    )
