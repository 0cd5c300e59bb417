import random

import numpy as np
import xxhash

from recograph.llm import simhash
from recograph.llm.linked import smallest_reachable


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > len(hashes))


def plain_components(ids, prints, distance=2):
    root = list(range(len(ids)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                root[top(i)] = top(j)
    least = {}
    for i, own in enumerate(ids):
        if own is not None:
            least[top(i)] = min(own, least.get(top(i), own))
    return [least.get(top(i)) for i in range(len(ids))]


def test_fingerprints_match_a_plain_count():
    random.seed(1)
    texts = ["", "one", "one TWO", "a b c", "Été  déjà vu\tA\x0bb", " ".join(random.choice("abcdefgh") for _ in range(70_000))]
    assert [simhash.fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_linked_fingerprints_share_an_anchor():
    rng = np.random.default_rng(3)
    for x in rng.integers(0, 1 << 63, 60, dtype=np.uint64):
        own = set(simhash.anchors(np.array([x]))[0].tolist())
        assert len(own) <= 33
        for _ in range(30):
            a, b = (np.uint64(1) << np.uint64(int(i)) for i in rng.integers(0, 64, 2))
            assert own & set(simhash.anchors(np.array([x ^ a ^ b]))[0].tolist())


def test_near_links_find_all_groups(spark):
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 40, dtype=np.uint64)] + [0, 3, (1 << 64) - 1]
    for _ in range(500):  # chains and dense groups around existing fingerprints
        x = prints[int(rng.integers(0, len(prints)))]
        for i in rng.integers(0, 64, int(rng.integers(1, 5))):
            x ^= 1 << int(i)
        prints.append(x)
    frame = spark.createDataFrame([(int(np.uint64(x).view(np.int64)),) for x in prints], "fingerprint long")
    for distance in (0, 1, 2):
        roots = {r.node: r.root for r in smallest_reachable(simhash.near_links(frame, distance)).collect()}
        signed = [int(np.uint64(x).view(np.int64)) for x in prints]
        assert [roots.get(x, x) for x in signed] == plain_components(signed, prints, distance)


def test_near_duplicates_of_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and runs home"
    rows = [(5, text, 1), (3, text.upper(), 2), (9, None, 3), (7, "", 4), (7, "", 4), (None, text, 5), (None, "quite another text here", 6), (1, "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")
    got = sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str)
    names = plain_components([r[0] for r in rows], [plain_fingerprint(r[1] or "") for r in rows])
    want = [(r[0], f"{plain_fingerprint(r[1] or ''):016x}", n) for r, n in zip(rows, names)]
    assert got == sorted(want, key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_smallest_reachable_follows_long_chains(spark):
    order = list(range(1, 300))
    random.Random(4).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001), (5, 5), (None, 7)], "a long, b long")
    roots = {r.node: r.root for r in smallest_reachable(links).collect()}
    assert roots == {i: 1 for i in range(1, 300)} | {1000: 1000, 1001: 1000}
