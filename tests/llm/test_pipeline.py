import random

import corpus_pipeline
from recograph.llm.frames import table


def test_stages_keep_columns_and_drop_what_they_reject(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = table(spark, folder, "documents")
    counts, names = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == names, name
        counts.append(docs.count())
        assert docs.select("doc_id").distinct().count() == counts[-1]
    assert all(a > b > 0.7 * a for a, b in zip(counts, counts[1:]))
    assert {r.shard for r in corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()} == set(range(8))


def test_rows_without_ids_and_repeated_ids(spark):
    from recograph.llm.simhash import first_of_each_group

    text = "one two three four five six seven"
    rows = [(1, text), (2, text), (3, "another text that differs in all words"), (3, "another text that differs in all words"), (None, "words of a row without an id"), (None, text)]
    kept = first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4]], key=str)


def test_filters_join_the_shorter_list_of_ids(spark):
    from recograph.llm.samples import with_ids

    docs = spark.createDataFrame([(i, "text") for i in [*range(10), 3, 4, None]], "doc_id long, text string")
    for wanted, kind in (([0, 1, 2, 3, 5, 6, 7, 8, None], "LeftAnti"), ([3, None], "LeftSemi")):
        kept = with_ids(docs, "doc_id", docs.select("doc_id"), spark.createDataFrame([(i,) for i in wanted], "id long"))
        assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*wanted, 3], key=str)
        assert kind in kept._jdf.queryExecution().optimizedPlan().toString()


def test_different_texts_under_one_id_are_not_lost(spark):
    from recograph.llm.simhash import first_of_each_group

    a, b = "one two three four five six seven", "another text that differs in all of its words"
    rows = [(1, a, 0, 0), (2, a, 1, 1), (1, b, 2, 2), (3, b, 3, 3), (4, None, 4, 4)]
    kept = first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, _first int, _own_id int")).collect()
    assert set(map(tuple, kept)) == {rows[0], rows[2], rows[4]} and len(kept) == 3


def test_run_on_odd_documents_and_on_none(spark, scratch_dir):
    # Made-up documents with a column that has a name the stages use themselves.
    rng = random.Random(2)
    words = "the of and house river morning green stone walked slowly under bright sky with old friends near water".split()
    text = lambda: " ".join(rng.choice(words) for _ in range(80)).capitalize() + "."
    docs = [(i, text(), "en", "src1", 0, i) for i in range(60)]
    docs += [(None, text(), None, None, None, 1), (5, None, "en", "src1", 0, 2), (5, "", "en", "src1", 0, 3), docs[7]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _group int"
    for name, rows in (("some", docs), ("none", [])):
        folder = f"{scratch_dir}/{name}"
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, i % 9 > 0, False) for i in range(40)], "doc_id long, quality boolean, toxic boolean").selectExpr(
            "doc_id", "int(quality) quality", "int(toxic) toxic").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, text())], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        result = corpus_pipeline.run(spark, folder)
        assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "_group", "shard"]
        found = [tuple(r)[:6] for r in result.collect()]
        assert set(found) <= set(docs) and len(found) == len(set(found)) and (name == "none") == (not found)
