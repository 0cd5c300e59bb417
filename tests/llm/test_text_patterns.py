"""Periodic runs, licence notices and spelling variants against plain versions that try everything."""

import random
import re

import numpy as np
import pytest

from recograph.llm import licenses, periodic, queries, spelling


def plain_runs(words, shortest=24, times=3):
    found = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(shortest, times * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((i, n, p) for (i, n), p in found.items())


def some_words(rng):
    words = [rng.choice("abc") for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(4)):
        part = [rng.choice("abcd") for _ in range(rng.randrange(1, 12))]
        words += (part * rng.randrange(2, 9))[: rng.randrange(1, 80)] + [rng.choice("abc") for _ in range(rng.randrange(9))]
    return words


def test_runs_of_random_words_equal_trying_every_period():
    rng = random.Random(7)
    for _ in range(300):
        words = some_words(rng)
        for shortest, times in ((24, 3), (3, 3), (4, 4)):
            found = periodic.find_runs(np.array([ord(w) for w in words], np.int64), shortest, times)
            assert [tuple(r) for r in found.tolist()] == plain_runs(words, shortest, times)


def test_runs_of_documents(spark):
    rng = random.Random(8)
    texts = [" ".join(some_words(rng)) for _ in range(200)] + ["", None, " \t", "a " * 30, "a " * 30, "na na " * 40, "x y " * 50_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in periodic.with_runs(docs, "found").collect()}
    for i, text in enumerate(texts[:-1]):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = plain_runs(words)
        assert [tuple(r) for r in rows[i]["found"]["runs"]] == runs and rows[i]["runs"] == "kept"
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert rows[i]["found"]["kept"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert [tuple(r) for r in rows[len(texts) - 1]["found"]["runs"]] == [(0, 100_000, 2)]
    digests = {r["doc_id"]: r for r in queries.periodic_runs_of(docs).collect()}
    longest = digests[len(texts) - 1]
    assert (longest["start"], longest["length"], longest["period"], longest["exponent_milli"]) == (0, 100_000, 2, 50_000_000)
    assert digests[200]["n_runs"] == 0 and digests[200]["start"] is None and digests[200]["runs_sha256"] == digests[201]["collapsed_sha256"]


def plain_near(words):
    return {(a, b) for a in words for b in words if spelling.one_edit(a.encode("latin-1"), b.encode("latin-1"))}


def test_one_edit():
    near = lambda a, b: spelling.one_edit(a.encode(), b.encode())
    assert near("colour", "color") and near("color", "colour") and near("abc", "abd") and near("aab", "ab") and near("b", "")
    assert not near("abc", "abc") and not near("abc", "acb") and not near("abcd", "ab") and not near("abcx", "ybcd")


@pytest.mark.parametrize("letters, sizes", [("ab", range(1, 9)), ("abcdeféÿ", range(3, 7)), ("ab", range(62, 68))])
def test_near_words_equal_comparing_all_pairs(spark, letters, sizes):
    rng = random.Random(len(letters) + max(sizes))
    words = {"".join(rng.choice(letters) for _ in range(rng.choice(sizes))) for _ in range(150)}
    for w in list(words)[:80]:
        at = rng.randrange(len(w))
        words |= {w[:at] + rng.choice(letters) + w[at + rng.randrange(2) :]}
    found = spelling.near_words(spark.createDataFrame([(w, len(w)) for w in sorted(words)], "word string, n long")).collect()
    assert len(found) == len({(r["word"], r["near"]) for r in found}) and {(r["word"], r["near"]) for r in found} == plain_near(words)
    assert all(r["near_n"] == len(r["near"]) for r in found)


def test_deeper_subtrees_give_the_same_pairs():
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abcde") for _ in range(rng.randrange(5, 9))) for _ in range(400)})
    coded, groups = [w.encode() for w in words], np.arange(256) % spelling.GROUPS
    vectors = spelling.frequency_vectors(coded, groups)
    for depth in (2, 5, 7):
        who, where = spelling.subtrees(vectors, depth)
        own = [coded[i] for i in who]
        near = [tuple(sorted((own[a], own[b]))) for x, y in spelling._Trie(where, vectors[who], depth).pairs() for a, b in zip(x, y) if spelling.one_edit(own[a], own[b])]
        assert len(near) == len(set(near)) and {(a.decode(), b.decode()) for a, b in near} == {p for p in plain_near(words) if p[0] < p[1]}


def test_spelling_variants_of_documents(spark):
    texts = [("colours " * 200 + "colourés " * 15) * 10, "Coloures,coloures colourez colourez", "colorrs " * 2, None, "", "Once upon", "zzzzzzzz zzzzzzzz"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    rows = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert rows == {
        "colours": (None, "colours", 2000, 3, None),
        "colourés": ("colours", "colours", 150, 2, 2000),
        "coloures": ("colours", "colours", 2, 3, 2000),
        "colourez": (None, "colourez", 2, 1, None),
        "colorrs": ("colours", "colours", 2, 1, 2000),
        "zzzzzzzz": (None, "zzzzzzzz", 2, 0, None),
    }
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_forms_are_followed_to_the_last(spark):
    steps = [(f"w{i}", f"w{i + 1}") for i in range(7)] + [("x", "w3")]
    roots = spelling.last_forms(spark.createDataFrame(steps, "word string, form string")).collect()
    assert {(r["word"], r["root"]) for r in roots} == {(w, "w7") for w, _ in steps}


def plain_notices(text, share):
    """Labels of the templates that some stretch of the text, as long as a template, holds to the given share."""
    words, found = licenses.words_of(text), set()
    for label, texts in licenses.NOTICES.items():
        for t in map(licenses.words_of, texts):
            if any(len(set(t) & set(words[i : i + len(t)])) >= share * len(set(t)) - 1e-9 for i in range(max(1, len(words) - len(t) + 1))):
                found.add(label)
    return found


def test_notices_equal_trying_every_stretch(spark):
    rng = random.Random(5)
    notices = [t for texts in licenses.NOTICES.values() for t in texts]
    common = "the of and this is under work version license public source to any free".split()
    texts = []
    for _ in range(150):
        words = rng.choice(notices).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(common)
        fill = lambda: [rng.choice(common) for _ in range(rng.randrange(90))]
        texts.append(" ".join(fill() + words + fill()))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", "...", "MIT"])], "doc_id long, text string")
    rows = {r["doc_id"]: r["found"] for r in licenses.with_licenses(docs, "found").collect()}
    for i, text in enumerate(texts):
        assert {n["label"] for n in rows[i]["notices"]} >= plain_notices(text, 0.9)
        words = licenses.words_of(text)
        for n in rows[i]["notices"]:
            part = set(words[n["start"] : n["end"]])
            best = max(len(part & set(t)) / len(set(t)) for t in map(licenses.words_of, licenses.NOTICES[n["label"]]))
            assert 0.9 <= n["share"] <= best
    assert [rows[150 + i]["n_words"] for i in range(4)] == [0, 0, 0, 1] and not any(rows[150 + i]["notices"] for i in range(4))


def test_phrases(spark):
    text = "MIT License, mit license; the GNU General\nPublic License. CC-BY cc bys émit license"
    docs = spark.createDataFrame([(text,)], "text string")
    found = licenses.with_licenses(docs).first()["licenses"]
    assert found["n_words"] == 15
    assert sorted((p["start"], p["label"]) for p in found["phrases"]) == [(0, "mit"), (2, "mit"), (5, "gpl"), (9, "cc-by")]
