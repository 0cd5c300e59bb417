import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from recograph.llm import repeats


def plain_removal(texts, length):
    """(removed flags) of each text by counting every string."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        result.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return result


def corpus(seed, count=60):
    """Made-up texts that share passages, copies and edited copies, with lengths around the threshold."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (15, 22, 25, 28, 60, 150)]
    texts = ["the " * 120, "x" * 500, passages[2], passages[2], "", None]
    for _ in range(count):
        parts = [" ".join(word() for _ in range(rng.randint(0, 80)))]
        for _ in range(rng.randint(0, 3)):
            own = rng.choice(passages)
            a = rng.randint(0, 20)
            parts += [own[a:], word()]
        texts.append(" ".join(parts))
    for t in rng.sample([t for t in texts if t], 15):  # copies with one letter changed
        i = rng.randrange(len(t))
        texts.append(t[:i] + "#" + t[i + 1 :])
    return texts


@pytest.mark.parametrize("most_together", [2000, 2])
def test_removal_matches_counting_every_string(spark, monkeypatch, most_together):
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (31, most_together))
    texts = corpus(most_together)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    for length in (100, 200):
        got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs, length).collect()}
        want = plain_removal([(t or "").encode() for t in texts], length)
        assert {i: w for i, w in enumerate(want) if got[i] != w} == {}
        assert 0 < sum(w[1] for w in want) < sum(w[0] for w in want)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + "!"), (2, "short")], "doc_id long, text string")
    got = sorted(tuple(r)[:4] for r in repeats.without_repeats(docs).select("n_bytes", "n_removed", "n_spans", "id").collect() if r.n_bytes > 5)
    assert [g[:3] for g in got] == [(289, 289, 1), (289, 289, 1), (290, 289, 1)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_hashing_a_large_batch_takes_little_memory():
    texts = [str(i).encode() * 400 for i in range(1000, 6000)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc", "text"])
    repeats.runs(texts[:1], 200)  # tables that all later calls share
    tracemalloc.start()
    try:
        done = sum(len(keys) for keys, part in repeats._batches([batch]) if len(repeats.runs(part, 200)[0]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert done == len(texts)
    assert peak < 64 << 20
