"""Cases at the edges: far vertices, well-linked sources, time zones, large ids, bodies that are almost JSON."""

from __future__ import annotations

import datetime as dt

from recograph.functions.columns import safe_cast
from recograph.operators.pagerank import personalized_pagerank
from recograph.operators.similarity import similar_games
from recograph.operators.tags import tag_cooccurrence
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED = "msg_id long, game_key long, op string, body string, event_time timestamp, received_at timestamp"


def message(i, op, body, key=None, at=dt.datetime(2026, 1, 1, 2)):
    return (i, key, op, body, at, at)


def test_personalized_pagerank_reaches_the_end_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1, 1.0) for i in range(1, 60)], "src long, dst long, weight double")
    assert personalized_pagerank(edges, seed=1, tolerance=0.1).count() == 60


def test_text_that_is_no_decimal_number_gives_null(spark):
    texts = spark.createDataFrame([("12d",), ("NaN",), ("12.7",), (" 3e1 ",), ("Infinity",)], "t string")
    rows = texts.select("t", safe_cast(F.col("t"), T.StringType(), T.IntegerType()).alias("i"), safe_cast(F.col("t"), T.StringType(), T.DoubleType()).alias("d")).collect()
    assert {r.t: (r.i, r.d) for r in rows} == {"12d": (None, None), "NaN": (None, None), "12.7": (12, 12.7), " 3e1 ": (30, 30.0), "Infinity": (None, None)}


def test_similar_games_take_ids_of_any_size(spark):
    far = 5_000_000_000_000
    rows = [(1, [far + i for i in range(20)]), (2, [far + i for i in range(1, 20)]), (3, [1, 2, 3])]
    pairs = similar_games(spark.createDataFrame(rows, "id long, fans_liked array<long>")).collect()
    assert [(r.x, r.y, r.jaccard) for r in pairs] == [(1, 2, 0.95)]


def test_tags_carried_together(spark):
    tag = "array<struct<id: long, name: string>>"
    catalog = spark.createDataFrame([(1, [(10, "a")], [(20, "b"), (20, "B")]), (1, [(10, "a")], None), (2, [(10, "a"), (99, "?")], []), (None, [(10, "a")], [(20, "b")])], f"id long, categories {tag}, mechanics {tag}")
    taxonomy = spark.createDataFrame([(10, "category", "A"), (20, "mechanic", "B"), (30, "mechanic", "C")], "type_id long, kind string, name string")
    assert [tuple(r) for r in tag_cooccurrence(catalog, taxonomy).collect()] == [(10, "category", "A", 20, "mechanic", "B", 1, 0.5)]
