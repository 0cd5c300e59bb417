"""Reports with values worked out by hand, and the ranking job from file to file."""

from __future__ import annotations

import json
import os

import pytest

from recograph.operators.catalog import quality_report
from recograph.operators.ranking import ranking_drift
from recograph.operators.tags import tag_name_issues
from recograph.plans.ranking_job import InvalidCatalog, rank_json_catalog
from recograph.sources.catalog import RECORD_SCHEMA

# Made-up catalogue: odd titles, a repeated row, a missing list, links to games without a record.
RECORDS = [
    {"id": 1, "title": 'Two, "three"\n four ', "year": 2001, "rank": 1, "rating": {"rating": 7.5, "num_of_reviews": 3},
     "recommendations": {"fans_liked": [2, 2, 1, None, 9]}, "minplayers": 4, "maxplayers": 2},
    {"id": 2, "title": None, "year": 2002, "rank": 2, "rating": {"rating": None, "num_of_reviews": None},
     "recommendations": {"fans_liked": []}},
    {"id": 2, "title": None, "year": 2002, "rank": 2, "rating": None, "recommendations": {"fans_liked": []}},
    {"id": 3, "title": "", "year": 2003, "rank": 3, "recommendations": None},
    {"id": 3, "title": "", "year": 2003, "rank": 3, "recommendations": None},
    {"id": None, "title": "Unknown", "recommendations": {"fans_liked": [1]}},
]


def test_quality_report_counts_each_kind_of_dirt(spark):
    rows = [{**{f.name: None for f in RECORD_SCHEMA}, **r} for r in RECORDS]
    records = spark.createDataFrame([tuple(r[f.name] for f in RECORD_SCHEMA) for r in rows], RECORD_SCHEMA)
    report = quality_report(records, spark.range(1)).first().asDict()
    assert report == {
        "rows": 6, "null_ids": 1, "distinct_ids": 3, "repeated_id_rows": 2, "exact_duplicate_rows": 1, "null_lists": 2,
        "empty_lists": 2, "null_elements": 1, "self_loop_elements": 1, "repeated_elements": 1, "placeholder_ids": 1,
        "unknown_titles": 1, "inverted_players": 1,
    }


def test_ranking_from_json_files_to_csv(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.mkdir(source)
    for name, part in (("a", RECORDS[:2]), ("b", RECORDS[2:])):
        with open(os.path.join(source, f"{name}.json"), "w") as file:
            json.dump(part, file, indent=1)
    rows = {r["GameID"]: r for r in rank_json_catalog(spark, source, out).collect()}
    assert {i: r["Title"] for i, r in rows.items()} == {1: RECORDS[0]["title"], 2: None, 3: ""}
    assert {i: r["Recommendations"] for i, r in rows.items()} == {1: 5, 2: 0, 3: -1}
    # Game 1 keeps a quarter of its rank by liking itself; game 2 gets two quarters.
    first = 0.15 / (1 - 0.85 / 4)
    assert rows[3]["PageRankScore"] < rows[1]["PageRankScore"] < rows[2]["PageRankScore"]
    assert rows[1]["PageRankScore"] / rows[3]["PageRankScore"] == pytest.approx(first / 0.15, rel=0.01)


def test_an_unusable_json_catalogue_writes_no_csv(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "empty.json"), os.path.join(scratch_dir, "out")
    with open(source, "w") as file:
        file.write("[]")
    with pytest.raises(InvalidCatalog):
        rank_json_catalog(spark, source, out)
    assert not os.path.exists(out)


def test_a_broken_json_file_fails_the_job(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "broken.json"), os.path.join(scratch_dir, "out")
    with open(source, "w") as file:
        file.write('[{"id": 1, "title": "cut o')  # made up for the test
    with pytest.raises(Exception, match="not a JSON array"):
        rank_json_catalog(spark, source, out)
    assert not os.path.exists(out)


def test_tag_names_that_differ(spark):
    tag = "array<struct<id: long, name: string>>"
    catalog = spark.createDataFrame([(1, [(10, " dice  GAME"), (10, "Dice game")], [(20, "Cards")])], f"id long, categories {tag}, mechanics {tag}")
    taxonomy = spark.createDataFrame([(10, "category", "Dice game"), (20, "mechanic", "Auction")], "type_id long, kind string, name string")
    rows = {r["raw_name"]: (r["canonical_name"], r["occurrences"], r["normalized_match"]) for r in tag_name_issues(catalog, taxonomy).collect()}
    assert rows == {" dice  GAME": ("Dice game", 1, True), "Cards": ("Auction", 1, False)}


def test_drift_ignores_noise_in_scores(spark):
    before = spark.createDataFrame([(1, 2.0), (2, 1.0 + 1e-13), (3, 1.0)], "GameID long, PageRankScore double")
    after = spark.createDataFrame([(2, 1.0), (3, 1.0 + 1e-13), (4, 3.0)], "GameID long, PageRankScore double")
    changes = spark.createDataFrame([(1, True, (7,)), (4, False, (8,))], "id long, deleted boolean, stamp struct<m: long>")
    rows = {r["GameID"]: (r["old_position"], r["new_position"], r["position_change"], r["change"], r["msg_id"])
            for r in ranking_drift(before, after, changes).collect()}
    assert rows == {1: (1, None, None, "delete", 7), 2: (2, 2, 0, None, None), 3: (3, 3, 0, None, None), 4: (None, 1, None, "upsert", 8)}
