"""Named catalogue queries: flatten, validate, enrich, summarise, deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recograph.operators import catalog as ops
from recograph.plans import tables


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested records flattened to the fourteen typed catalogue columns."""
    return tables.catalog(spark, data_dir)


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validity report of the catalogue."""
    return ops.validate_catalog(tables.catalog(spark, data_dir))


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with play time, player range, list length and rating category."""
    return ops.enrich_catalog(tables.catalog(spark, data_dir))


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game count, mean rating, mean list length and year range."""
    return ops.catalog_stats(ops.enrich_catalog(tables.catalog(spark, data_dir)))


def catalog_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen row per game id, with the number of rows that carried the id."""
    cols = ["title", "year", "rank", "rating_value", "num_reviews", "fans_liked"]
    return ops.dedup_catalog(tables.catalog(spark, data_dir), cols)


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the kinds of dirt that change the graph or the ranking."""
    placeholders = tables.graph(spark, data_dir).vertices.filter("is_placeholder")
    return ops.quality_report(tables.records(spark, data_dir), placeholders)


# DuckDB statements over the tables (registered as views under their names)
# that state what each query returns; tests compare the queries with them.
LOAD_CATALOG_SQL = """
SELECT id, title, year, rank, minplayers, maxplayers, minplaytime, maxplaytime, minage,
       struct_extract(rating, 'rating') AS rating_value,
       struct_extract(rating, 'num_of_reviews') AS num_reviews,
       struct_extract(recommendations, 'fans_liked') AS fans_liked,
       struct_extract(types, 'categories') AS categories,
       struct_extract(types, 'mechanics') AS mechanics
FROM game_records
"""

ENRICH_CATALOG_SQL = """
WITH c AS (""" + LOAD_CATALOG_SQL + """)
SELECT *,
       (CAST(minplaytime AS DOUBLE) + CAST(maxplaytime AS DOUBLE)) / 2 AS avgPlayTime,
       concat_ws('-', CAST(minplayers AS VARCHAR), CAST(maxplayers AS VARCHAR)) AS playerRange,
       CAST(CASE WHEN fans_liked IS NULL THEN -1 ELSE len(fans_liked) END AS INTEGER) AS recommendationCount,
       CASE WHEN rating_value >= 8 THEN 'Excelente' WHEN rating_value >= 7 THEN 'Muito Bom'
            WHEN rating_value >= 6 THEN 'Bom' ELSE 'Aceitável' END AS ratingCategory
FROM c
"""

VALIDATE_CATALOG_SQL = """
WITH c AS (""" + LOAD_CATALOG_SQL + """),
n AS (SELECT count(*) AS row_count, count(id) AS i, count(title) AS t, count(year) AS y, count(rank) AS r,
             count(rating_value) AS v, count(fans_liked) AS f FROM c),
m AS (SELECT row_count, list_filter([CASE WHEN i = 0 THEN 'id' END, CASE WHEN t = 0 THEN 'title' END,
                                     CASE WHEN y = 0 THEN 'year' END, CASE WHEN r = 0 THEN 'rank' END,
                                     CASE WHEN v = 0 THEN 'rating_value' END, CASE WHEN f = 0 THEN 'fans_liked' END],
                                    lambda x: x IS NOT NULL) AS missing_columns FROM n)
SELECT row_count > 0 AND len(missing_columns) = 0 AS is_valid, CAST(row_count AS BIGINT) AS row_count,
       missing_columns,
       CASE WHEN len(missing_columns) > 0 THEN 'missing required columns: ' || array_to_string(missing_columns, ', ')
            WHEN row_count = 0 THEN 'the catalogue is empty'
            ELSE 'valid catalogue with ' || CAST(row_count AS VARCHAR) || ' rows' END AS message
FROM m
"""

CATALOG_STATS_SQL = """
WITH e AS (""" + ENRICH_CATALOG_SQL + """)
SELECT CAST(count(id) AS BIGINT) AS total_games, avg(rating_value) AS avg_rating,
       avg(CAST(recommendationCount AS DOUBLE)) AS avg_recommendations,
       CAST(min(year) AS INTEGER) AS earliest_year, CAST(max(year) AS INTEGER) AS latest_year
FROM e
"""

CATALOG_DEDUP_SQL = """
WITH c AS (""" + LOAD_CATALOG_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY num_reviews DESC NULLS LAST,
                                   rank ASC NULLS LAST, title ASC NULLS LAST, len(fans_liked) DESC NULLS LAST, year ASC NULLS FIRST,
                                   rating_value ASC NULLS FIRST, fans_liked ASC NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY id) AS copies
      FROM c WHERE id IS NOT NULL)
SELECT id, title, year, rank, rating_value, num_reviews, fans_liked, CAST(copies AS BIGINT) AS copies
FROM r WHERE rn = 1
"""
