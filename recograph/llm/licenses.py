"""Licence notices in texts: named phrases, and whole notices even if some words differ.

Notices are found by an exact similarity join.  A block of text meets a
template if it holds at least a given share of the template's different
words.  Template words are ordered by how often the whole corpus uses them,
rarest first.  A block that lacks all of the first few (the template's
prefix) can't reach the share any more, so only blocks around a prefix word
are looked at; blocks with too few template words are skipped by length, and
a comparison ends as soon as the words left on either side can't suffice.

Blocks have twice the length of a template, rounded up to a power of two,
and overlap by half, so wherever a notice stands, one block holds all of it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.llm.samples import with_text_result

#: Phrases that name a licence, with the label each gives.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Wording of common notices by label.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "cc-by-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "mit-text": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met"
    ],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

FOUND = (
    "struct<n_words: bigint, phrases: array<struct<label: string, start: bigint>>,"
    " notices: array<struct<label: string, start: bigint, end: bigint, share: double>>>"
)

#: Bytes as words see them: a-z, digits and anything beyond ASCII stay, A-Z count as a-z, all else is a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))

#: Templates travel to every task, so their text is bounded.
MOST_TEMPLATE_BYTES = 16_000_000


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, in lower case as far as A-Z go."""
    return text.encode().translate(_WORD_BYTES).split()


class Templates:
    """An index of notices by their rarest words."""

    def __init__(self, notices: Mapping[str, Sequence[str]], counts: Mapping[bytes, int], share: float):
        self.share = share
        self.rank = {w: i for i, w in enumerate(sorted(counts, key=lambda w: (counts[w], w)))}
        self.ordered, self.by_word = [], defaultdict(list)
        for label, texts in notices.items():
            for text in texts:
                words = words_of(text)
                ranks = sorted({self.rank[w] for w in words})
                if not ranks:
                    continue
                needed = math.ceil(share * len(ranks) - 1e-9)
                half = 1 << (len(words) - 1).bit_length()
                for word in ranks[: len(ranks) - needed + 1]:
                    self.by_word[word].append(len(self.ordered))
                self.ordered.append((label, ranks, needed, half))
        self.prefix = {w for w, i in self.rank.items() if i in self.by_word}

    def search(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """(label, start, end, share) of the best block for each stretch of text that meets a template."""
        blocks, met = {}, []
        seen = set()
        for at, word in enumerate(words):
            if word not in self.prefix:
                continue
            for template in self.by_word[self.rank[word]]:
                half = self.ordered[template][3]
                for block in (at // half - 1, at // half):
                    if block >= 0 or len(words) <= half:
                        seen.add((template, max(block, 0), half))
        for template, block, half in seen:
            label, ranks, needed, _ = self.ordered[template]
            if (block, half) not in blocks:
                part = words[block * half : (block + 2) * half]
                blocks[block, half] = sorted({self.rank[w] for w in part if w in self.rank})
            common = overlap(ranks, blocks[block, half], needed)
            if common:
                met.append((label, block * half, min(len(words), (block + 2) * half), common / len(ranks)))
        return sorted(met)


def overlap(left: list[int], right: list[int], needed: int) -> int:
    """How many numbers two sorted lists share, or 0 as soon as that can't reach ``needed``."""
    i = j = common = 0
    while i < len(left) and j < len(right):
        if common + min(len(left) - i, len(right) - j) < needed:
            return 0
        if left[i] == right[j]:
            common += 1
        i, j = i + (left[i] <= right[j]), j + (right[j] <= left[i])
    return common if common >= needed else 0


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text_column: str = "text") -> dict[bytes, int]:
    """How often all texts together use each word of ``vocabulary``; the result is no larger than that."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(filter(vocabulary.__contains__, words_of(text.as_py() or "")))
        yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    rows = docs.select(F.col(text_column)).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return dict.fromkeys(vocabulary, 0) | {bytes(r["word"]): r["n"] for r in rows}


def places(line: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which ``phrase`` begins in a line of words with a space on each side of every word."""
    found, at = [], line.find(phrase)
    word = before = 0
    while at >= 0:
        word, before = word + line.count(b" ", before, at), at
        found.append(word)
        at = line.find(phrase, at + 1)
    return found


def with_licenses(
    docs: DataFrame,
    name: str = "licenses",
    text_column: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    share: float = 0.9,
) -> DataFrame:
    """``docs`` with a struct ``name`` that tells which licences each text names or quotes.

    ``n_words`` counts the text's words.  ``phrases`` lists every place (word
    number from 0) where the words of a phrase stand in a row, with its label.
    ``notices`` lists every block of text that holds at least ``share`` of a
    template's different words: its label, first word, end and that share.
    Blocks overlap, so a notice can be in two of them.

    A null text counts as empty: no words, and empty lists.  Rows are
    independent of each other, so repeated rows get equal results and other
    columns stay as they are; ``name`` must not be one of them.  Templates of
    over ``MOST_TEMPLATE_BYTES`` in all are refused, since every task holds them.
    """
    texts = [t for group in notices.values() for t in group]
    if sum(len(t.encode()) for t in texts) > MOST_TEMPLATE_BYTES:
        raise ValueError("too many templates for one search; search for a part of them at a time")
    templates = Templates(notices, word_frequencies(docs, {w for t in texts for w in words_of(t)}, text_column), share)
    wanted = [(b" %s " % b" ".join(words_of(p)), label) for p, label in phrases.items()]

    def found(batch: list[str]) -> pa.Array:
        rows = []
        for text in batch:
            words = words_of(text)
            line = b" %s " % b" ".join(words)
            named = [{"label": label, "start": at} for phrase, label in wanted for at in places(line, phrase)]
            quoted = [dict(zip(("label", "start", "end", "share"), hit)) for hit in templates.search(words)]
            rows.append({"n_words": len(words), "phrases": named, "notices": quoted})
        return pa.array(rows, _ARROW)

    return with_text_result(docs, text_column, name, FOUND, found)


_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))),
])
