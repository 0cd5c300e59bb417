"""Toxicity scores from a learned lexicon that tolerates misspelling.

The lexicon comes from labelled texts: words, or word beginnings, that toxic
texts use and others don't.  It is kept as a trie.  To find misspelled terms,
the Levenshtein automaton of the allowed number of edits runs over the trie
and the text's word at the same time; the automaton's states are built when a
word first needs them, so each later word costs one table lookup a letter.

Whether a term is abuse depends on what stands around it.  Terms in quotation
marks or next to words of reporting count for less than terms used directly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.llm.samples import sampled_texts, with_text_result

#: What a term counts for: used directly, misspelled, and either of them when quoted.
DIRECT, MISSPELLED, QUOTED = 1.0, 0.6, 0.15
WINDOW = 6
_QUOTES = "\"“”„«»‘"
_REPORTING = frozenset("said says quote quoted quotes called word term wrote insult slur dijo palabra insulto dit mot insulte sagte wort beleidigung".split())
_EDGES = re.compile(r"^\W+|[\W_]+$")


class TermAutomaton:
    """Matches words against terms, and their beginnings against word beginnings, with at most one edit.

    A trie node is a number; a state is a set of (node, edits so far).  Terms
    and beginnings shorter than ``least_fuzzy`` letters must match exactly.
    """

    def __init__(self, terms: Iterable[str], beginnings: Iterable[str] = (), least_fuzzy: int = 5, most_states: int = 100_000):
        self.next: list[dict[str, int]] = [{}]
        self.ends: dict[int, bool] = {}  # node of a term: whether it may be misspelled
        self.stems: dict[int, bool] = {}  # the same for beginnings
        self.most_states = most_states
        for term in terms:
            self.ends[self._add(term)] = len(term) >= least_fuzzy
        for stem in beginnings:
            self.stems[self._add(stem)] = len(stem) >= least_fuzzy
        self._forget()

    def _add(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self.next[node]:
                self.next[node][letter] = len(self.next)
                self.next.append({})
            node = self.next[node][letter]
        return node

    def _forget(self) -> None:
        start = frozenset(self._skipped({(0, 0)}))
        self.states, self.numbers, self.moves, self.found, self.begun = [start], {start: 0}, [{}], [0.0], [0.0]

    def _skipped(self, state: set[tuple[int, int]]) -> set[tuple[int, int]]:
        """The state with letters of the term left out, as far as edits allow."""
        return state | {(child, 1) for node, edits in state if edits == 0 for child in self.next[node].values()}

    def _step(self, number: int, letter: str) -> int:
        new = set()
        for node, edits in self.states[number]:
            if letter in self.next[node]:
                new.add((self.next[node][letter], edits))
            if edits == 0:  # the letter is extra, or stands for another
                new.add((node, 1))
                new.update((child, 1) for child in self.next[node].values())
        state = frozenset(self._skipped(new))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            exact = any(edits == 0 and node in self.ends for node, edits in state)
            self.found.append(DIRECT if exact else MISSPELLED if any(self.ends.get(node) for node, _ in state) else 0.0)
            self.begun.append(MISSPELLED if any(self.stems.get(node) for node, _ in state) else 0.0)
        self.moves[number][letter] = self.numbers[state]
        return self.numbers[state]

    def match(self, word: str) -> float:
        """What the word counts for: 0 if it is no term."""
        node = 0
        for letter in word:
            node = self.next[node].get(letter, -1)
            if node in self.stems:
                return DIRECT
            if node < 0:
                break
        if len(self.states) > self.most_states:
            self._forget()
        state, begun = 0, 0.0
        for letter in word:
            move = self.moves[state].get(letter)
            state = self._step(state, letter) if move is None else move
            begun = begun or self.begun[state]
            if not self.states[state]:
                return begun
        return max(begun, self.found[state])


class TermCounts(dict):
    """What each token of a text counts for, worked out on first sight; forgets all when it is full."""

    def __init__(self, automaton: TermAutomaton, most: int = 300_000):
        self.automaton, self.most = automaton, most

    def __missing__(self, token: str) -> float:
        if len(self) >= self.most:
            self.clear()
        self[token] = found = self.automaton.match(_EDGES.sub("", token))
        return found


def term_use(text: str, counts: TermCounts) -> tuple[float, float, float]:
    """Measures of a text's use of terms: the sum over all, the largest in any window, and the sum per 100 words."""
    tokens = text.lower().split()
    hits = [(i, value) for i, value in enumerate(map(counts.__getitem__, tokens)) if value]
    if not hits:
        return 0.0, 0.0, 0.0
    total = most = 0.0
    near: list[tuple[int, float]] = []
    for i, value in hits:
        if quoted(tokens, i):
            value = min(value, QUOTED)
        near = [x for x in near if x[0] > i - WINDOW] + [(i, value)]
        most = max(most, sum(v for _, v in near))
        total += value
    return total, most, 100 * total / max(50, len(tokens))


def quoted(tokens: list[str], at: int) -> bool:
    """Whether the token stands in quotation marks or close after a word of reporting."""
    token = tokens[at]
    before, after = tokens[max(0, at - WINDOW) : at], tokens[at + 1 : at + 1 + WINDOW]
    opened = token[0] in _QUOTES or any(t[0] in _QUOTES and t[-1] not in _QUOTES for t in before)
    closed = token.rstrip(".,;:!?")[-1:] in _QUOTES or any(t.rstrip(".,;:!?")[-1:] in _QUOTES for t in after)
    return opened and closed or any(t.strip(".,;:!?") in _REPORTING for t in before[-2:])


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, and a logistic regression on its use."""

    terms: tuple[str, ...]
    beginnings: tuple[str, ...]
    weights: np.ndarray

    def scorer(self):
        """A function from texts to probabilities that keeps what it learns about words."""
        counts = TermCounts(TermAutomaton(self.terms, self.beginnings))

        def score(texts: list[str]) -> np.ndarray:
            x = design([term_use(t, counts) for t in texts])
            return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))

        return score


def design(use: list[tuple[float, float, float]]) -> np.ndarray:
    """The regression's inputs: all of them grow with the use of terms."""
    x = np.array(use).reshape(len(use), 3)
    return np.column_stack([np.ones(len(x)), np.minimum(1, x[:, 0]), np.log1p(x)])


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, rounds: int = 2000, rate: float = 0.05) -> np.ndarray:
    """Logistic regression whose weights, but for the constant, are not negative: more use is never less toxic."""
    weights, first, second = np.zeros(x.shape[1]), 0.0, 0.0
    for step in range(1, rounds + 1):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y) / len(y) + decay * np.r_[0, weights[1:]]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights[1:] = np.maximum(weights[1:], 0)
    return weights


def choose_terms(counted: list[tuple[str, int, int]], toxic: int, clean: int, least: int = 5, times: float = 30.0) -> tuple[list[str], list[str]]:
    """Terms and word beginnings from (beginning, toxic texts, clean texts) counts; whole words end in a space.

    A beginning is taken if at least ``least`` toxic texts have it, and a
    share of them ``times`` that of clean texts.  It is made longer as long as
    nearly all of its toxic texts keep it, and covers all that start with it.
    Whole words that fulfil the same are terms even if a beginning covers them.
    """
    share = {b: t for b, t, c in counted if t >= least and t / toxic >= times * (c + 0.5) / max(1, clean)}
    longer: dict[str, str] = {}
    for b in share:
        if b[:-1] in share and share[b] >= 0.97 * share[b[:-1]]:
            longer[b[:-1]] = b
    terms, stems = [b.strip() for b in share if b[-1] == " "], []
    for b in sorted(share, key=len):
        if any(b.startswith(s) for s in stems) or b[:-1] in share and longer.get(b[:-1]) == b:
            continue
        while b in longer:
            b = longer[b]
        if b[-1] != " ":
            stems.append(b)
    return sorted(set(terms)), sorted(set(stems))


def _beginnings(texts: list[str]) -> pa.Array:
    found = []
    for text in texts:
        words = {_EDGES.sub("", t) + " " for t in text.lower().split()}
        found.append(sorted({w[:n] for w in words for n in range(4, min(len(w), 13) + 1)} | {w for w in words if w != " "}))
    return pa.array(found, pa.list_(pa.string()))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_toxic: int = 3000, most_clean: int = 6000, id_column: str = "doc_id", text_column: str = "text"
) -> ToxicityModel:
    """Learn lexicon and weights from documents that ``labels`` (``id``, ``label`` 0 or 1) marks.

    At most ``most_toxic`` and ``most_clean`` texts are used, drawn evenly,
    and every word or beginning of theirs that passes the test of ``choose_terms``.
    Without both kinds of text the lexicon is empty and every score is the
    same: the share of toxic texts, 0 if there are none.
    """
    drawn = [
        sampled_texts(docs, labels, most, id_column, text_column, F.col("label") == value).withColumn("toxic", F.lit(value))
        for value, most in ((1, most_toxic), (0, most_clean))
    ]
    sample = drawn[0].unionByName(drawn[1]).persist()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        sample.unpersist()
        return ToxicityModel((), (), np.array([30.0 if toxic else -30.0, 0, 0, 0, 0]))
    words = with_text_result(sample, "text", "beginnings", "array<string>", _beginnings)
    counted = words.select("toxic", F.explode("beginnings").alias("b")).groupBy("b").agg(F.sum("toxic").alias("t"), F.sum(F.lit(1) - F.col("toxic")).alias("c"))
    top = counted.where(F.col("t") >= 5).where(F.col("t") / toxic >= 30.0 * (F.col("c") + 0.5) / clean)
    terms, stems = choose_terms([tuple(r) for r in top.collect()], toxic, clean)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TermCounts(TermAutomaton(terms, stems))
        for batch in batches:
            rows = [(*term_use(text, counts), float(label)) for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.record_batch([pa.array(c, pa.float64()) for c in zip(*rows)] or [pa.array([], pa.float64())] * 4, ["a", "b", "c", "toxic"])

    rows = np.array([tuple(r) for r in sample.select("text", "toxic").mapInArrow(used, "a double, b double, c double, toxic double").collect()])
    sample.unpersist()
    return ToxicityModel(tuple(terms), tuple(stems), fit_logistic(design(rows[:, :3]), rows[:, 3]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score", text_column: str = "text") -> DataFrame:
    """``docs`` with the probability that each text is toxic, from 0 to 1; null texts count as empty."""
    scorers: list = []  # one for each task, made on first use

    def compute(texts: list[str]) -> pa.Array:
        if not scorers:
            scorers.append(model.scorer())
        return pa.array(scorers[0](texts), pa.float64())

    return with_text_result(docs, text_column, name, "double", compute)
