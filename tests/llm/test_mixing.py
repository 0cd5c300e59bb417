import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recograph.llm import mixing

def levels():
    return {"domain": F.col("domain"), "lang": F.col("lang")}


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "en", 100), ("a", "de", 1000), ("a", "fr", 1000), ("b", "en", 5000), ("b", None, 5000), (None, "en", 10)], "domain string, lang string, tokens long")
    rows = mixing.budgets(leaves, ["domain", "lang"], {"domain": {"a": 2.0}, "lang": {"en": 2.0}}, F.lit(3210.0), 1).collect()
    # Root: weights 2, 1, 1; the null domain holds 10 only, so a gets 2133.3, of which it can hold 2100, and b the rest.
    assert {(r.domain, r.lang): r.budget for r in rows} == {
        ("a", "en"): 100, ("a", "de"): 1000, ("a", "fr"): 1000, ("b", "en"): 733, ("b", None): 367, (None, "en"): 10}


def test_leaves_read_whole_epochs_and_then_a_prefix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BINS", 8)
    docs = [(i, "word " * (i % 9 + 1), "ab"[i % 10 == 0], "en", 0) for i in range(400)]
    docs += [(900, None, "a", "en", 0), (901, "", None, "en", 0), (None, "x y", "a", "en", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, domain string, lang string, epoch int")
    rows = mixing.mix(frame, levels(), {"domain": {"b": 1.0}}, share=0.5, epochs=3).collect()
    words, total = defaultdict(int), defaultdict(int)
    for i, text, domain, _, _ in docs:
        total[domain] += len((text or "").split())
    for r in rows:
        words[r.domain] += r.n_tokens
    budget = sum(total.values()) * 0.5
    want = min(3 * total["b"], budget / 2)
    assert want <= words["b"] < want + 10 and budget - want <= words["a"] < budget - want + 10
    times = defaultdict(list)
    for r in rows:
        times[r.domain, r.id].append(r.epoch)
    assert all(sorted(t) == list(range(len(t))) or len(t) == len(set(t)) for t in times.values())
    again = mixing.mix(frame, levels(), {"domain": {"b": 1.0}}, share=0.5, epochs=3)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


@pytest.mark.parametrize("share", [0.0, 5.0])
def test_extremes_and_empty_tables(spark, share):
    frame = spark.createDataFrame([(1, "a b", "a", "en"), (1, "a b", "a", "en"), (2, "c", "b", "en")], "doc_id long, text string, domain string, lang string")
    assert mixing.mix(frame, levels(), {}, share=share, epochs=2).count() == (6 if share else 0)
    assert mixing.mix(frame.limit(0), levels(), {}).count() == 0


def test_chosen_documents_equal_reading_in_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BINS", 16)
    rng = random.Random(6)
    docs = [(rng.randrange(250), "w " * rng.randrange(9), rng.choice(["a", "b", None]), "en") for _ in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, domain string, lang string")
    found = Counter((r.id, r.domain, r.epoch, r.n_tokens) for r in mixing.mix(frame, levels(), {"domain": {"a": 3.0}}, share=0.7, epochs=2).collect())
    sizes = Counter()
    for _, text, domain, _ in docs:
        sizes[domain] += text.count("w")
    leaves = spark.createDataFrame([(d, "en", n) for d, n in sizes.items()], "domain string, lang string, tokens long")
    budgets = {r.domain: r.budget for r in mixing.budgets(leaves, ["domain", "lang"], {"domain": {"a": 3.0}}, F.lit(0.7 * sum(sizes.values())), 2).collect()}
    expected = Counter()
    for domain, budget in budgets.items():
        own = [(i, text.count("w")) for i, text, d, _ in docs if d == domain]
        whole = min(2, budget // sizes[domain])
        expected.update((i, domain, epoch, n) for epoch in range(whole) for i, n in own)
        ids = spark.createDataFrame([(i,) for i in {i for i, _ in own}], "id long")
        turn = {r.id: r.turn for r in ids.select("id", F.xxhash64(F.lit(42), F.lit(whole).cast("int"), "id").alias("turn")).collect()}
        left = budget - whole * sizes[domain]
        for i in sorted(turn, key=lambda i: ((turn[i] >> 20) % 16, turn[i], i)):
            if left > 0:
                expected.update((i, domain, whole, n) for j, n in own if j == i)
            left -= sum(n for j, n in own if j == i)
    assert found == expected
