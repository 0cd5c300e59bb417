import math
import random
from collections import Counter

from pyspark.sql import functions as F

from recograph.llm.search import search


def plain_search(texts, query, k):
    """Best (score, id) by scoring every document."""
    words = {i: Counter((t or "").lower().split()) for i, t in texts}
    mean = sum(sum(c.values()) for c in words.values()) / len(words)
    df = Counter(w for c in words.values() for w in c)
    scores = []
    for i, own in words.items():
        length, score = sum(own.values()), 0.0
        for w, times in words[query].items():
            if w in own:
                rarity = math.log(1 + (len(words) - df[w] + 0.5) / (df[w] + 0.5))
                score += times * rarity * own[w] * 2.2 / (own[w] + 1.2 * (0.25 + 0.75 * length / mean))
        if score:
            scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_results_equal_scoring_every_document(spark):
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(20_000)]
    texts = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 60)))) for i in range(1500)]
    texts += [(2000, texts[50][1]), (2001, texts[50][1]), (2050, None), (2100, "unseen")]
    docs = spark.createDataFrame([(*t, 0.0) for t in texts], "doc_id long, text string, score double").repartition(3)
    rows = search(docs, F.col("doc_id") % 50 == 0, k=5, shard_words=5000, query_block=7).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query, r.position)):
        got.setdefault(r.query, []).append((r.id, round(r.score, 6)))
    for query, text in texts:
        if query % 50 == 0 and text:
            want = [(i, round(s, 6)) for i, s in plain_search(texts, query, 5)]
            assert [s for _, s in got[query]] == [s for _, s in want]
            assert sorted(got[query]) == sorted(want) or want[-1][1] == got[query][-1][1]
    assert 2050 not in got and got[2100] == [(2100, got[2100][0][1])]


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(0, "a b"), (0, "a b"), (None, "a"), (1, "")], "doc_id long, text string")
    rows = search(docs, F.lit(True), k=10).collect()
    assert sorted((r.query, r.position, r.id) for r in rows if r.id is not None) == [(0, 1, 0), (0, 2, 0)]
    assert sum(r.id is None for r in rows) == 1
    assert search(docs.limit(0), F.lit(True)).count() == 0
