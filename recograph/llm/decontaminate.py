"""Finding passages of benchmark items in documents, edited ones included.

A passage matches an item if at most a fifth of the item's words must be
changed, dropped or added.  Candidates come from locality-sensitive hashing:
the CGK random walk turns a sequence of words into a longer one such that few
edits become few differing places, and windows of an item's size that agree
with the item in a few sampled places are candidates.  Walks and samples are
repeated until a match at the limit is found with the recall asked for.  The
edit distance of each candidate is then computed exactly.

Each edit can put the walks out of step, so the longer the sequence, the less
of it agrees.  Long items are therefore looked for by pieces: if at most a fifth
of an item's words are edited, the same holds for one of its pieces at least.
The exact comparison is with the whole item.

Windows are only laid where they can match.  Between the words that a match
may change, at least one run of words is left whole, and its length is known,
so a window is laid for each run of that length that a text shares with a
piece, at the distance from it that the run has from the piece's start.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.llm.rolling import mixed, word_hashes
from recograph.llm.samples import unused, with_text_result

SIMILARITY = 0.8
MATCH = "array<struct<item_id: long, distance: int, first_word: int, n_words: int>>"
_FIELDS = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
_LONGEST_RUN = 4
_LONGEST_PIECE = 40
#: Share of places that agree at the limit of edits, for the longest pieces and only dropped words, which disturb the walks most.
_AGREEING = 1 / 4


def sampled_walks(windows: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Words in sampled places of the CGK embeddings of each window: (windows, repetitions, samples).

    Rows of ``windows`` hold ``sizes`` word hashes and then zeros.  At each
    place of the embedding the current word is written, and a coin that depends
    on the repetition, the place and the word says whether to move on.  Two
    sequences that differ by an edit soon fall into step again.  ``shares``
    (repetitions, samples) says where in twice the window's size to sample.
    """
    count, repeats = len(windows), len(shares)
    places = (shares[None] * 2 * sizes[:, None, None]).astype(np.int64)
    words, at = np.zeros(places.shape, np.uint64), np.zeros((count, repeats), np.int64)
    padded, rows = np.hstack([windows, np.zeros((count, 1), np.uint64)]), np.arange(count)[:, None]
    for place in range(2 * int(sizes.max(initial=0))):
        word = padded[rows, at]
        words = np.where(places == place, word[:, :, None], words)
        coins = mixed(np.arange(repeats, dtype=np.uint64) + np.uint64((place + 1) << 20))
        at = np.minimum(sizes[:, None], at + (mixed(word ^ coins) >> np.uint64(63)).astype(np.int64))
    return words


def edit_distances(items: np.ndarray, words: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Least edits between each row of ``items`` and any part of the same row of ``words``: rows of (edits, start, end).

    Rows of ``items`` and ``words`` end in zeros.  Edits above ``most`` may be cut short.
    """
    found = np.stack([most + 1, np.zeros_like(most), np.zeros_like(most)], axis=1)
    left, sizes, one = np.arange(len(items)), (items != 0).sum(axis=1), np.int64(1 << 32)
    steps = np.arange(words.shape[1] + 1) * one
    row = np.tile(np.arange(words.shape[1] + 1), (len(items), 1))  # edits in the upper half, the start in the lower
    for i in range(items.shape[1] + 1):
        if i:
            new = row + one
            np.minimum(new[:, 1:], row[:, :-1] + (items[left, i - 1, None] != words) * one, out=new[:, 1:])
            row = np.minimum.accumulate(new - steps, axis=1) + steps
        edits = row >> 32
        least = edits.min(axis=1)
        done = sizes[left] == i
        if done.any():
            end = edits[done].argmin(axis=1)
            found[left[done]] = np.stack([least[done], row[done, end] & (one - 1), end], axis=1)
        going = ~done & (least <= most[left])
        if not going.all():
            left, row, words = left[going], row[going], words[going]
        if not len(left):
            break
    return found


def _padded(rows: list[np.ndarray]) -> np.ndarray:
    """Rows of word hashes, filled up with zeros."""
    padded = np.zeros((len(rows), max(map(len, rows))), np.uint64)
    for own, row in zip(padded, rows):
        own[: len(row)] = row
    return padded


class ItemIndex:
    """Benchmark items ready for matching; ``recall`` is per match at the limit of edits that ``SIMILARITY`` sets."""

    def __init__(self, items: list[tuple[int | None, str]], similarity: float = SIMILARITY, samples: int = 2, recall: float = 0.99):
        hashes, bounds = word_hashes([text for _, text in items])
        self.ids = [i for i, _ in items]
        self.words = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        self.allowed = np.array([int(len(w) * (1 - similarity) + 1e-9) for w in self.words], np.int64)
        self.repeats = math.ceil(math.log(1 - recall) / math.log(1 - _AGREEING**samples))
        pieces = [(i, at, part) for i, words in enumerate(self.words) if len(words) for at, part in self._pieces(words)]
        runs = defaultdict(list)  # by length of the run that a match leaves whole
        for number, (_, _, words) in enumerate(pieces):
            edits = int(len(words) * (1 - similarity) + 1e-9)
            length = min(_LONGEST_RUN, -(-(len(words) - edits) // (edits + 1)))
            runs[length] += [(h, number, at) for at, h in enumerate(self._runs(words, length))]
        self.runs = {length: self._sorted(found) for length, found in runs.items()}
        self.places = [(i, at) for i, at, _ in pieces]
        self.lengths = np.array([len(words) for _, _, words in pieces], np.int64)
        self.longest = int(self.lengths.max(initial=0))
        self.shares = np.random.default_rng(len("walks")).random((self.repeats, samples))
        self.keys = [defaultdict(list) for _ in range(self.repeats)]
        if pieces:
            for number, keys in enumerate(self.keys_of(_padded([words for _, _, words in pieces]), self.lengths).tolist()):
                for table, key in zip(self.keys, keys):
                    if key:
                        table[key].append(number)

    @staticmethod
    def _pieces(words: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The item in pieces of about the same size, each with its start."""
        count = -(-len(words) // _LONGEST_PIECE)
        cuts = [len(words) * i // count for i in range(count + 1)]
        return [(a, words[a:b]) for a, b in zip(cuts, cuts[1:])]

    @staticmethod
    def _runs(words: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` words."""
        count = max(0, len(words) - length + 1)
        found = np.zeros(count, np.uint64)
        for i in range(length):
            found = mixed(found + words[i : i + count])
        return found

    @staticmethod
    def _sorted(found: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        hashes, item, at = (np.array(x, t) for x, t in zip(zip(*sorted(found)), (np.uint64, np.int64, np.int64)))
        quick = np.zeros(1 << 20, bool)
        quick[hashes >> np.uint64(44)] = True
        return hashes, item, at, quick

    def keys_of(self, windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Buckets of each window, one for each repetition: its size and the words in the sampled places.

        0 if a walk had come to its end before a sampled place: all walks agree there.
        """
        found = []
        for i in range(0, len(windows), 500):
            words = sampled_walks(windows[i : i + 500], sizes[i : i + 500], self.shares)
            key = mixed(np.repeat(sizes[i : i + 500, None].astype(np.uint64), self.repeats, axis=1))
            for sample in range(words.shape[2]):
                key = mixed(key + words[:, :, sample])
            found.append(np.where((words == 0).any(axis=2), np.uint64(0), key))
        return np.concatenate(found) if found else np.zeros((0, self.repeats), np.uint64)

    def _windows(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and sizes of the windows to compare."""
        found = [np.zeros((0, 2), np.int64)]
        for length, (known, item, at, quick) in self.runs.items():
            runs = self._runs(hashes, length)
            hits = np.flatnonzero(quick[runs >> np.uint64(44)])
            low, high = np.searchsorted(known, runs[hits]), np.searchsorted(known, runs[hits], "right")
            hits, low, count = hits[high > low], low[high > low], (high - low)[high > low]
            each = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            hits, item_of, at_of = np.repeat(hits, count), item[each], at[each]
            text = np.searchsorted(bounds, hits, "right") - 1
            inside = hits + length <= bounds[text + 1]  # a run doesn't reach into the next text
            sizes = self.lengths[item_of]
            starts = np.clip(hits - at_of, bounds[text], np.maximum(bounds[text], bounds[text + 1] - sizes))
            found.append(np.stack([starts, sizes], axis=1)[inside])
        both = np.unique(np.concatenate(found), axis=0)
        return both[:, 0], both[:, 1]

    def _compared(self, candidates: list[tuple[int, int, int]], hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Exact results for (text, item, about where the item starts): (text, item) and (edits, first word, words)."""
        parts: list[list[int]] = []  # text, item, first and last start; starts close together are compared at once
        for t, i, start in candidates:
            if parts and parts[-1][:2] == [t, i] and start <= parts[-1][3] + self.allowed[i]:
                parts[-1][3] = start
            else:
                parts.append([t, i, start, start])
        spans = []
        for t, i, first, last in parts:
            size, most = len(self.words[i]), int(self.allowed[i])
            spans.append((max(int(bounds[t]), first - most), min(int(bounds[t + 1]), last + size + most), t, i))
        spans.sort(key=lambda s: (s[1] - s[0], s))
        while spans:
            block = spans[-max(1, (1 << 15) // (spans[-1][1] - spans[-1][0] + 1)) :]
            del spans[-len(block) :]
            items, words = _padded([self.words[i] for _, _, _, i in block]), _padded([hashes[a:b] for a, b, _, _ in block])
            results = edit_distances(items, words, self.allowed[[i for _, _, _, i in block]])
            for (first, _, t, i), (edits, a, b) in zip(block, results.tolist()):
                yield (t, i), (edits, first - int(bounds[t]) + a, b - a)

    def match(self, texts: list[str]) -> list[list[dict]]:
        """For each text, its best match with each item that it contains."""
        hashes, bounds = word_hashes(texts)
        found: list[dict] = [{} for _ in texts]
        starts, sizes = self._windows(hashes, bounds)
        if len(starts):
            text = np.searchsorted(bounds, starts, "right") - 1
            padded = np.concatenate([hashes, np.zeros(self.longest, np.uint64)])
            places = np.arange(self.longest)
            inside = (places < sizes[:, None]) & (starts[:, None] + places < bounds[text + 1][:, None])
            windows = np.where(inside, padded[starts[:, None] + places], np.uint64(0))
            candidates = set()
            for row, keys in enumerate(self.keys_of(windows, sizes).tolist()):
                for number in {n for table, key in zip(self.keys, keys) for n in table.get(key, ())}:
                    i, at = self.places[number]
                    candidates.add((int(text[row]), i, int(starts[row]) - at))
            for (t, i), best in self._compared(sorted(candidates), hashes, bounds):
                if best[0] <= self.allowed[i] and best < found[t].get(i, (math.inf,)):
                    found[t][i] = best
        return [[{"item_id": self.ids[i], "distance": b[0], "first_word": b[1], "n_words": b[2]} for i, b in sorted(own.items())] for own in found]


def item_blocks(items: DataFrame, id_column: str, text_column: str, most: int) -> Iterator[list[tuple[int | None, str]]]:
    """The items in lists of at most ``most``, of which the driver and each task hold one at a time."""
    block = []
    for row in items.select(F.col(id_column).cast("long"), F.col(text_column)).where(F.col(text_column).isNotNull()).toLocalIterator():
        block.append(tuple(row))
        if len(block) == most:
            yield block
            block = []
    if block:
        yield block


def _matched(docs: DataFrame, block: list[tuple[int | None, str]], name: str, text_column: str) -> DataFrame:
    index: list[ItemIndex] = []  # built in each task on first use

    def compute(texts: list[str]) -> pa.Array:
        if not index:
            index.append(ItemIndex(block))
        return pa.array(index[0].match(texts), _FIELDS)

    return with_text_result(docs, text_column, name, MATCH, compute)


def benchmark_passages(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text", most_items: int = 20_000,
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``id``, ``item_id``, ``distance`` (edited words), ``first_word``
    and ``n_words`` (where the passage stands).  Documents without a match have
    no row.  Null and empty texts and items match nothing; items under five
    words must occur unchanged; repeated rows each have their matches.  Larger
    benchmarks than ``most_items`` are matched in several passes.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    empty = texts.limit(0).select("id", F.explode(F.lit(None).cast(MATCH)).alias("m")).select("id", "m.*")
    for block in item_blocks(items, item_id_column, item_text_column, most_items):
        empty = empty.unionByName(_matched(texts, block, "found", "text").select("id", F.explode("found").alias("m")).select("id", "m.*"))
    return empty


def without_passages(
    docs: DataFrame, items: DataFrame, text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text", most_items: int = 20_000
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for block in item_blocks(items, item_id_column, item_text_column, most_items):
        name = unused(docs, "found")
        docs = _matched(docs, block, name, text_column).where(F.size(name) == 0).drop(name)
    return docs
