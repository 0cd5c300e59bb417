import random

import numpy as np
import pytest

from recograph.llm import decontaminate
from recograph.llm.rolling import word_hashes


def plain_distance(a, b):
    """Least edits between ``a`` and any part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        kind = rng.random()
        if kind < 0.4:
            words[i] = "changed"
        elif kind < 0.7 and len(words) > 1:
            del words[i]
        else:
            words.insert(i, "added")
    return words


def test_word_hashes_ignore_case_and_marks():
    a, bounds = word_hashes(["Été, the  END!", "", "the end"])
    assert bounds.tolist() == [0, 3, 3, 5]
    assert (a[1:3] == a[3:5]).all() and len(set(a.tolist())) == 3


def test_edited_passages_are_found_and_others_are_not(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(text(n))) for i, n in enumerate([9, 14, 20, 31, 31, 45, 60, 5, 3])]
    docs, planted = [], 0
    for i in range(400):
        own, inside = text(rng.randint(0, 200)), text(rng.randint(0, 100))
        if i % 2:
            words = items[rng.randrange(len(items))][1].split()
            inside = edited(words, rng.randint(0, len(words) // 5 + 1), rng) + inside
        docs.append((i, " ".join(own + inside).upper() if i % 3 else ",  ".join(own + inside), "x"))
    frame = spark.createDataFrame([*docs, (1000, None, "x"), (1001, "", "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*items, (50, None), (51, "...")], "item_id long, text string")
    got = {(r.id, r.item_id): r.distance for r in decontaminate.benchmark_passages(frame, benchmark, most_items=5).collect()}
    want = {}
    for i, t, _ in docs:
        words = t.lower().replace(",", "").split()
        for item, passage in items:
            own = passage.split()
            if set(own) & set(words) and (d := plain_distance(own, words)) <= int(len(own) / 5 + 1e-9):
                want[i, item] = d
    assert set(got) <= set(want)
    assert len(got) >= 0.98 * len(want) > 100
    assert np.mean([got[k] == want[k] for k in got]) > 0.98
    kept = {r.doc_id for r in decontaminate.without_passages(frame, benchmark, most_items=5).collect()}
    assert kept == {r.doc_id for r in frame.collect()} - {i for i, _ in got}


@pytest.mark.parametrize("kind", ["dropped", "replaced", "added"])
@pytest.mark.parametrize("size", [10, 25, 40, 59, 120, 300])
def test_recall_at_the_limit_of_edits(size, kind):
    rng = random.Random(size)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [text(size) for _ in range(100)]
    docs = []
    for item in items:
        words = list(item)
        for at in sorted(rng.sample(range(size), size // 5), reverse=True):
            words[at : at + (kind != "added")] = [] if kind == "dropped" else ["new"]
        docs.append(" ".join(text(size) + words + text(size)))
    index = decontaminate.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    found = [any(m["item_id"] == i for m in matches) for i, matches in enumerate(index.match(docs))]
    assert np.mean(found) >= 0.99


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_passages(docs, items).count() == 0
    assert decontaminate.without_passages(docs, items).count() == 1
