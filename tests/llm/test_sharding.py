import zlib
from collections import defaultdict

from recograph.llm.sharding import assign_shards, schedule


def test_schedule_takes_the_largest_first():
    placed = schedule([(("group", i), s) for i, s in enumerate([7, 6, 5, 4, 3])], 2)
    assert placed == {("group", 0): 0, ("group", 1): 1, ("group", 2): 1, ("group", 3): 0, ("group", 4): 0}


def test_shards_are_balanced_and_keep_equal_texts_together(spark):
    texts = [f"text {i % 700} " + "é" * (i % 37) for i in range(2000)] + ["same text"] * 60 + [None, "", None]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int, size int")
    rows = assign_shards(docs, shards=4, bundles=256).collect()
    assert len(rows) == len(texts)
    loads, shards, places = defaultdict(int), defaultdict(set), defaultdict(list)
    for r in rows:
        data = (texts[r.id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        loads[r.shard] += r["size"]
        shards[data].add(r.shard)
        places[r.shard].append((r.slot, r.id))
    assert all(len(s) == 1 for s in shards.values())
    assert max(loads.values()) - min(loads.values()) < 0.03 * sum(loads.values()) / 4
    for own in places.values():
        assert [s for s, _ in sorted(own)] == list(range(len(own)))
        assert sorted(own) == sorted(own, key=lambda x: x[1])


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    rows = assign_shards(docs, shards=8).collect()
    assert len(rows) == 3 and len({r.shard for r in rows if r.id == 1}) == 1
    assert assign_shards(docs.limit(0)).count() == 0
