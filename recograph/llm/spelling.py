"""Spelling variants: words of a corpus that differ by one letter, and the usual form of each.

Words are arranged in a trie by how often they use each group of letters:
the first level branches on the count of the first group, and so on.  One
added letter raises one count by one, a dropped one lowers one, and a
replaced one may do both.  The near words of a word are therefore found by a
depth-first search that may go one branch up once (the surplus) and one
branch down once (the deficit).  What it reaches is compared letter by letter.

The trie is split at its upper levels into subtrees that tasks search on
their own.  A word goes to its own subtree and to those that the same budget
reaches from there, but only to earlier ones, so that two words meet once.
The more words, the more levels are split off, which keeps subtrees small.
All words of a subtree are searched at once: one step takes all pairs of
branches that can still match one level down.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.llm.frames import saved

#: Groups of letters, one for each level of the trie.
GROUPS = 16
#: Counts above this are taken as equal, which lets more words through to the comparison, never fewer.
_MOST = 250
_WIDTH = 64


def word_counts(docs: DataFrame, shortest: int = 7, text_column: str = "text") -> DataFrame:
    """(``word``, ``n``): how often each word of at least ``shortest`` letters occurs in all texts.

    Words are runs of Latin letters, accented ones included; A-Z count as a-z.
    """
    letters = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(letters.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > 500_000:
                    yield _batch({"word": (list(counts), pa.string()), "n": (list(counts.values()), pa.int64())})
                    counts.clear()
        yield _batch({"word": (list(counts), pa.string()), "n": (list(counts.values()), pa.int64())})

    return docs.select(text_column).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.record_batch([pa.array(v, kind) for v, kind in columns.values()], list(columns))


def letter_groups(words: DataFrame) -> np.ndarray:
    """The group of each letter (by code, 0 to 255), so that all groups are used about equally.

    The commonest letters get groups of their own.  Groups only steer the
    search; any choice gives the same near words.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    groups, loads = np.zeros(256, np.int64), [0] * GROUPS
    for r in sorted(letters.collect(), key=lambda r: (-r["count"], r["letter"])):  # as many rows as the alphabet has letters
        if r["letter"]:
            groups[ord(r["letter"])] = least = loads.index(min(loads))
            loads[least] += r["count"]
    return groups


def frequency_vectors(words: list[bytes], groups: np.ndarray) -> np.ndarray:
    """Letter counts by group, one row for each word (Latin-1 bytes)."""
    of = np.repeat(np.arange(len(words)) * GROUPS, np.fromiter(map(len, words), np.int64, len(words)))
    counts = np.bincount(of + groups[np.frombuffer(b"".join(words), np.uint8)], minlength=len(words) * GROUPS)
    return np.minimum(counts, _MOST).reshape(-1, GROUPS)


def subtree_names(vectors: np.ndarray, depth: int) -> np.ndarray:
    """The subtree of each row of counts: the first ``depth`` (7 at most) as one number."""
    return vectors[:, :depth] @ (1 << 8 * np.arange(depth))


def subtrees(vectors: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, subtree) for each word's own subtree and the earlier ones in reach."""
    own, step = vectors[:, :depth], np.eye(depth, dtype=np.int64)
    moves = [np.zeros(depth, np.int64)]
    # Going to an earlier subtree means that the first count that changes goes down.
    for i in range(depth):
        moves.append(-step[i])
        moves.extend(step[j] - step[i] for j in range(i + 1, depth))
    who, where = [], []
    for move in moves:
        there = own + move
        real = np.flatnonzero((there >= 0).all(axis=1))
        who.append(real)
        where.append(subtree_names(there[real], depth))
    return np.concatenate(who), np.concatenate(where)


class _Trie:
    """Words sorted by subtree and counts; every level's nodes are stretches of them."""

    def __init__(self, subtree: np.ndarray, vectors: np.ndarray, depth: int):
        self.order = np.lexsort([*vectors.T[::-1], subtree])
        subtree, self.vectors = subtree[self.order], vectors[self.order]
        first = np.r_[True, subtree[1:] != subtree[:-1]]
        self.subtree, self.starts, self.keys, self.children = subtree, [], [], []
        node = np.cumsum(first) - 1
        for level in range(GROUPS):
            count = self.vectors[:, level]
            first = first | np.r_[True, count[1:] != count[:-1]]
            starts = np.flatnonzero(first)
            self.starts.append(starts)
            self.keys.append(node[starts] * (_MOST + 3) + count[starts] + 1)
            self.children.append(np.searchsorted(node[starts], np.arange(node[-1] + 2)))
            node = np.cumsum(first) - 1
        self.ends = np.r_[self.starts[-1][1:], len(subtree)]
        self.depth = depth

    def search(self, level: int, left: np.ndarray, right: np.ndarray, surplus: int, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of leaves below pairs of nodes whose counts differ within the budget."""
        if not len(left):
            return
        if level == GROUPS:
            yield left, right
            return
        begin = self.children[level][left]
        size = self.children[level][left + 1] - begin
        child = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        left, right, keys = np.repeat(left, size), np.repeat(right, size), self.keys[level]
        count = keys[child] - left * (_MOST + 3)
        for step in [0, *[1] * surplus, *[-1] * deficit]:
            wanted = right * (_MOST + 3) + count + step
            other = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            met = keys[other] == wanted
            if step < 0:
                met &= left != right  # within one node, the step up finds the same pairs
            yield from self.search(level + 1, child[met], other[met], surplus - (step > 0), deficit - (step < 0))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words in reach of each other of which one is at home in the subtree, as positions in the input."""
        nodes = self.starts[self.depth - 1]
        home = subtree_names(self.vectors[nodes], self.depth) == self.subtree[nodes]
        group = np.cumsum(np.r_[True, self.subtree[nodes][1:] != self.subtree[nodes][:-1]]) - 1
        home_of = np.full(group[-1] + 1, -1)
        home_of[group[home]] = np.flatnonzero(home)
        right = np.flatnonzero(home_of[group] >= 0)
        left = home_of[group[right]]
        moved = self.vectors[nodes[right], : self.depth] - self.vectors[nodes[left], : self.depth]
        more, fewer = (moved > 0).any(axis=1), (moved < 0).any(axis=1)
        for up in (0, 1):
            for down in (0, 1):
                now = (more == up) & (fewer == down)
                for a, b in self.search(self.depth, left[now], right[now], 1 - up, 1 - down):
                    yield from self._members(a, b)

    def _members(self, a: np.ndarray, b: np.ndarray, most: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words of two leaves each, at most about ``most`` at a time."""
        starts, ends = self.starts[-1], self.ends
        # One row for each word of the left leaf; within one leaf it meets the words after it.
        size = ends[a] - starts[a]
        word = np.repeat(starts[a] - np.cumsum(size) + size, size) + np.arange(size.sum())
        a, b = np.repeat(a, size), np.repeat(b, size)
        begin = np.where(a == b, word + 1, starts[b])
        size = ends[b] - begin
        parts = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + most, most), "right")
        for i, j in zip(parts, [*parts[1:], len(size)]):
            few = size[i:j]
            other = np.repeat(begin[i:j] - np.cumsum(few) + few, few) + np.arange(few.sum())
            yield self.order[np.repeat(word[i:j], few)], self.order[other]


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


class _Letters:
    """Compares many pairs of words at once."""

    def __init__(self, words: list[bytes]):
        self.words, self.sizes = words, np.fromiter(map(len, words), np.int64, len(words))
        width = int(min(_WIDTH, self.sizes.max()))
        self.ahead = np.array([w[:width] for w in words], f"S{width}").view(np.uint8).reshape(-1, width)
        self.back = np.array([w[::-1][:width] for w in words], f"S{width}").view(np.uint8).reshape(-1, width)
        self.begins, self.ends = (np.ascontiguousarray(x[:, :3].astype(np.int64)) @ [1, 256, 65536] for x in (self.ahead, self.back))

    def near(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that are one edit apart; words have at least 7 letters or are compared in full."""
        # One edit leaves the first three letters alone, or else the last three.
        likely = (self.begins[a] == self.begins[b]) | (self.ends[a] == self.ends[b]) | (np.minimum(self.sizes[a], self.sizes[b]) < 7)
        a, b = a[likely], b[likely]
        alike = lambda x: np.where((differ := x[a] != x[b]).any(axis=1), differ.argmax(axis=1), x.shape[1])
        longer = np.maximum(self.sizes[a], self.sizes[b])
        met = alike(self.ahead) + alike(self.back) >= longer - 1
        for i in np.flatnonzero(longer > self.ahead.shape[1]):
            met[i] = one_edit(self.words[a[i]], self.words[b[i]])
        return a[met], b[met]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words one edit apart, in both directions.

    ``words`` holds each ``word`` once with its count ``n``; returns ``word``, ``near`` and ``near_n``.
    """
    many = words.count()
    depth = min(7, max(2, math.ceil(math.log(many / 1500 + 1, 4))))
    groups = letter_groups(words)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [w.as_py().encode("latin-1") for w in batch.column(0)]
            if coded:
                who, where = subtrees(frequency_vectors(coded, groups), depth)
                rows = batch.take(pa.array(who))
                yield pa.record_batch([pa.array(where), *rows.columns], ["subtree", "word", "n"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held.num_rows >= 100_000:
                subtree = held.column("subtree").to_numpy()
                whole = int(np.searchsorted(subtree, subtree[-1]))
                yield from _near_rows(held.slice(0, whole), groups, depth)
                held = held.slice(whole)
        if held is not None:
            yield from _near_rows(held, groups, depth)

    rows = words.select("word", "n").mapInArrow(dealt, "subtree long, word string, n long")
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, many // 20_000)
    rows = rows.repartition(tasks, "subtree").sortWithinPartitions("subtree")
    return rows.mapInArrow(searched, "word string, near string, near_n long")


def _near_rows(rows: pa.Table, groups: np.ndarray, depth: int) -> Iterator[pa.RecordBatch]:
    """Near words among the words of whole subtrees."""
    if not rows.num_rows:
        return
    words, n = rows.column("word").combine_chunks(), rows.column("n").to_numpy()
    coded = [w.encode("latin-1") for w in words.to_pylist()]
    letters = _Letters(coded)
    for a, b in _Trie(rows.column("subtree").to_numpy(), frequency_vectors(coded, groups), depth).pairs():
        a, b = letters.near(a, b)
        a, b = np.r_[a, b], np.r_[b, a]
        yield pa.record_batch([words.take(pa.array(a)), words.take(pa.array(b)), pa.array(n[b])], ["word", "near", "near_n"])


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: (``word``, ``root``) for each row (``word``, ``form``).

    Every round doubles the steps taken.  Forms must not lead back to a word.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        moved = saved(roots.join(onward, F.col("root") == F.col("_at"), "left"), "forms")
        if not moved.where("_next is not null").head(1):
            return roots
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10, text_column: str = "text") -> DataFrame:
    """One row for each word of at least ``shortest`` letters that occurs ``least`` times or more.

    ``n`` counts its occurrences and ``n_near`` the words one edit apart.
    ``form`` is the commonest of those (of equals the first in code-point
    order) if it is at least ``ratio`` times as common as the word, with its
    count ``form_n``; else both are null.  ``root`` follows forms to the last
    one and is the word itself where it has no form.

    Null and empty texts add no words, repeated rows count each time, and an
    empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as common as the word")
    words = saved(word_counts(docs, shortest, text_column).where(F.col("n") >= least), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    usual = (-F.col("best.less")) >= F.lit(ratio) * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    ), "variants")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
