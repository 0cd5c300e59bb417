"""Runs of periodic text: stretches in which the same words come round again and again.

A run is a stretch of words in which words one period apart are equal, at
least ``times`` periods long, and as long as it can be.  Comparing a text
with itself at every possible period would take time with the square of its
length.  Instead all stretches of 1, 2, 4, ... words get a number, equal
stretches the same one (a dictionary of basic factors: each length is named
by pairs of names of half of it).  Where a stretch comes again within its own
length, which is within twice the length of the factors that it was paired
from, the distance is a period.  In a run these places form an arithmetic
progression, one word apart and all with the same distance, so its first and
last place give the whole run.  Each length answers for the periods above
half of it, and so every run is found once, with its smallest period.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recograph.llm.samples import with_text_result

RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, n_words: bigint, kept: string>"


def find_runs(codes: np.ndarray, shortest: int = 24, times: int = 3) -> np.ndarray:
    """(start, length, period) of every run in a row of word numbers, in order of start and period.

    A run has at least ``shortest`` words and ``times`` (3 or more) periods.
    """
    if times < 3:
        raise ValueError("shorter runs than three periods need not hold a factor and its next occurrence")
    n, length = len(codes), 1
    names, places, found = codes.astype(np.int64), np.arange(n), []
    while len(places) and (length // 2 + 1) * times <= n:
        order = np.argsort(names, kind="stable")
        names, at = names[order], places[order]
        same = names[1:] == names[:-1]
        gap = np.zeros(n, np.int64)
        gap[at[:-1][same]] = (at[1:] - at[:-1])[same]
        first = np.flatnonzero((gap > length // 2) & (gap <= length))
        if len(first):
            breaks = np.flatnonzero((np.diff(first) != 1) | (np.diff(gap[first]) != 0)) + 1
            starts, ends = first[np.r_[0, breaks]], first[np.r_[breaks - 1, len(first) - 1]]
            period = gap[starts]
            size = ends - starts + period + length
            fits = size >= np.maximum(shortest, times * period)
            found.append(np.stack([starts, size, period], axis=1)[fits])
        # A stretch that occurs once is in no longer one that occurs twice.
        again = np.r_[False, same] | np.r_[same, False]
        named = np.full(n + length, -1)
        named[at[again]] = np.cumsum(np.r_[True, ~same])[again]
        places = np.flatnonzero((named[:n] >= 0) & (named[length:] >= 0))
        names = named[places] * (n + 1) + named[places + length]
        length *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _compute(shortest: int, times: int):
    def of(texts: list[str]) -> pa.Array:
        words, bounds, codes, numbers = [], [0], [], itertools.count()
        for text in texts:
            own = text.encode().split()
            # Numbers start anew with each text, so nothing repeats across texts.
            codes.extend(map(defaultdict(numbers.__next__).__getitem__, own))
            words.extend(own)
            bounds.append(len(words))
        runs = find_runs(np.array(codes, np.int64), shortest, times)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        repeated = np.cumsum(change) > 0
        text_of = np.searchsorted(bounds, runs[:, 0], "right") - 1
        cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))
        rows = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - np.array(bounds)[text_of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"]
        )
        kept = [
            b" ".join(itertools.compress(words[a:b], (~repeated[a:b]).tolist()) if repeated[a:b].any() else words[a:b]).decode()
            for a, b in itertools.pairwise(bounds)
        ]
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows)
        return pa.StructArray.from_arrays([lists, pa.array(np.diff(bounds)), pa.array(kept, pa.string())], ["runs", "n_words", "kept"])

    return of


def with_runs(docs: DataFrame, name: str = "repetition", text_column: str = "text", shortest: int = 24, times: int = 3) -> DataFrame:
    """``docs`` with a struct ``name`` that describes the runs of each text.

    ``runs`` lists the start (word number from 0), length and smallest period
    of each run in words, ``n_words`` counts the text's words, and ``kept`` is the text without the
    repetitions: the words that no run contains after its first period,
    joined by single spaces.  Words are split at ASCII white space and
    compared as they are.

    A null text counts as empty: no runs, and ``kept`` is empty.  Rows are
    independent of each other, so repeated rows get equal results and other
    columns stay as they are; ``name`` must not be one of them.
    """
    return with_text_result(docs, text_column, name, RUNS, _compute(shortest, times))
