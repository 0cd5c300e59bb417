from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from recograph.operators.catalog import (
    catalog_stats,
    dedup_catalog,
    enrich_catalog,
    flatten_catalog,
    validate_catalog,
)
from recograph.sources.catalog import read_catalog_json
from tests.fixtures import record, records_frame


def test_enrich_one_record(spark):
    cat = enrich_catalog(flatten_catalog(records_frame(spark, [record(1, "Alpha", 3, 8.0, [2, 3, 3])])))
    row = cat.first()
    assert row["avgPlayTime"] == 67.5
    assert row["playerRange"] == "2-4"
    assert row["recommendationCount"] == 3
    assert row["ratingCategory"] == "Excelente"


def test_enrich_edges_and_nulls(spark):
    rows = [
        record(1, "a", 1, 7.0, None, players=(None, 4), times=(None, 30)),
        record(2, "b", 2, 6.999, [None, 3], players=(5, 2)),
        record(3, "c", 3, None, [], players=(None, None)),
        record(4, "d", 4, 6.0, [1]),
    ]
    out = {r["id"]: r for r in enrich_catalog(flatten_catalog(records_frame(spark, rows))).collect()}
    assert out[1]["playerRange"] == "4" and out[1]["avgPlayTime"] is None
    assert out[1]["recommendationCount"] == -1 and out[1]["ratingCategory"] == "Muito Bom"
    assert out[2]["playerRange"] == "5-2" and out[2]["recommendationCount"] == 2
    assert out[2]["ratingCategory"] == "Bom"
    assert out[3]["playerRange"] == "" and out[3]["ratingCategory"] == "Aceitável"
    assert out[4]["ratingCategory"] == "Bom"


def test_json_text_numbers_convert(spark, scratch_dir):
    path = f"{scratch_dir}/catalog.json"
    docs = [
        {"id": 1, "title": " Spaced  Title ", "year": "2016", "minage": "12.7", "rank": "x",
         "rating": {"rating": "8.5", "num_of_reviews": 10}, "recommendations": {"fans_liked": [2, "3"]}},
        {"id": 2, "year": 2017, "designers": ["someone"]},
    ]
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(docs, fh)
    cat = flatten_catalog(read_catalog_json(spark, path))
    rows = {r["id"]: r for r in cat.collect()}
    assert rows[1]["year"] == 2016 and rows[1]["minage"] == 12 and rows[1]["rank"] is None
    assert rows[1]["title"] == " Spaced  Title "
    assert rows[1]["rating_value"] == 8.5 and rows[1]["fans_liked"] == [2, 3]
    assert rows[2]["year"] == 2017 and rows[2]["fans_liked"] is None


def test_json_lines(spark, scratch_dir):
    path = f"{scratch_dir}/catalog.jsonl"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"id": 1, "title": "a"}\n{"id": 2, "title": "b"}\n')
    assert read_catalog_json(spark, path, multiline=False).count() == 2


def test_a_large_file_with_a_record_per_line_is_shared_by_tasks(spark, scratch_dir):
    lines = [json.dumps({"id": i, "title": f"[{i}], {{x}}]", "recommendations": {"fans_liked": [i + 1, 7]}}) for i in range(4000)]
    texts = {"lines": "\n".join(lines), "array": "[\n" + ",\n".join(lines) + "\n]\n", "tight": "[" + "\n,".join(lines) + "]"}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, text in texts.items():
            with open(f"{scratch_dir}/{name}.json", "w", encoding="utf-8") as fh:
                fh.write(text)
            read = read_catalog_json(spark, f"{scratch_dir}/{name}.json", multiline=False)
            assert read.rdd.getNumPartitions() > 4
            rows = flatten_catalog(read).select("id", "title", "fans_liked").collect()
            assert sorted(map(tuple, rows)) == [(i, f"[{i}], {{x}}]", [i + 1, 7]) for i in range(4000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with open(f"{scratch_dir}/none.json", "w", encoding="utf-8") as fh:
        fh.write("no records\n")
    with pytest.raises(Exception, match="not a JSON record"):
        read_catalog_json(spark, f"{scratch_dir}/none.json", multiline=False).collect()


def test_validate(spark):
    good = validate_catalog(flatten_catalog(records_frame(spark))).first()
    assert good["is_valid"] and good["row_count"] == 8 and good["missing_columns"] == []
    empty = validate_catalog(flatten_catalog(records_frame(spark, []))).first()
    assert not empty["is_valid"] and empty["row_count"] == 0
    no_ranks = validate_catalog(flatten_catalog(records_frame(spark)).withColumn("rank", F.lit(None).cast("int")))
    row = no_ranks.first()
    assert not row["is_valid"] and row["missing_columns"] == ["rank"]
    dropped = validate_catalog(flatten_catalog(records_frame(spark)).drop("title", "fans_liked")).first()
    assert dropped["missing_columns"] == ["title", "fans_liked"]


def test_dedup_chooses_most_reviews_then_rank(spark):
    rows = [
        record(1, "old", 5, 7.0, [2], reviews=10),
        record(1, "new", 9, 7.5, [3], reviews=20),
        record(1, "new", 9, 7.5, [3], reviews=20),
        record(2, "b", None, 6.0, [1], reviews=None),
        record(2, "a", 4, 6.0, [1], reviews=None),
        record(None, "no id", 1, 1.0, [1]),
    ]
    out = {r["id"]: r for r in dedup_catalog(flatten_catalog(records_frame(spark, rows))).collect()}
    assert set(out) == {1, 2}
    assert out[1]["title"] == "new" and out[1]["copies"] == 3
    assert out[2]["title"] == "a" and out[2]["copies"] == 2


def test_catalog_stats(spark):
    rows = [record(1, "a", 1, 8.0, [1, 2], year=-200), record(2, "b", 2, None, None, year=0),
            record(None, "c", 3, 6.0, [], year=None)]
    row = catalog_stats(enrich_catalog(flatten_catalog(records_frame(spark, rows)))).first()
    assert row["total_games"] == 2
    assert row["avg_rating"] == pytest.approx(7.0)
    assert row["avg_recommendations"] == pytest.approx((2 - 1 + 0) / 3)
    assert row["earliest_year"] == -200 and row["latest_year"] == 0
