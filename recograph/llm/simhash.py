"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two fingerprints are linked when they differ in at most two of 64 bits.  To
find all such pairs without comparing every pair, fingerprints meet at anchor
points: the words of a perfect Hamming code on 63 of the bits, with the 64th
bit free.  Every 64-bit word lies within one bit of an anchor (the covering
radius).  A linked pair has a word midway that is within one bit of both, so
both lie within two bits of the anchor that covers the midpoint.  Sending each
fingerprint to the anchors within the radius plus its half of the threshold,
33 at most, therefore brings every linked pair together at least once.  At
most 2,081 different fingerprints lie that close to one anchor, so no group
grows with the corpus, however many near copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.llm.frames import saved, utf8
from recograph.llm.linked import smallest_reachable
from recograph.llm.samples import unused, with_ids, with_text_result

SEED = 42
MAX_DISTANCE = 2
_CODE_BITS = np.uint64((1 << 63) - 1)


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(line, SEED)
    starts = [0, *(ends[: -words_per_shingle] + 1).tolist()]
    hashed, view = xxhash.xxh64_intdigest, memoryview(line)
    ends = ends[words_per_shingle - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = [hashed(view[a:b], SEED) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """(``id``, ``fingerprint``) of every document, the fingerprint as a signed long.

    A-Z are lower-cased and words are split at ASCII white space.  A text
    with fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), utf8(F.col(text_column)).alias("text"))
    return rows.mapInArrow(hashed, "id long, fingerprint long")


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors within two bits of each fingerprint, as parallel arrays (anchor, fingerprint)."""
    syndrome = np.zeros(len(prints), np.uint64)
    for i in range(1, 64):
        syndrome ^= ((prints >> np.uint64(i - 1)) & np.uint64(1)) * np.uint64(i)
    flip = lambda at: np.where(at > 0, np.uint64(1) << ((at - np.uint64(1)) & np.uint64(63)), np.uint64(0))
    home = prints ^ flip(syndrome)
    where, who = [home, home ^ ~_CODE_BITS], [prints, prints]
    for i in range(1, 64):
        other = syndrome ^ np.uint64(i)
        far = (other > i) & (syndrome > 0)
        where.append(prints[far] ^ flip(other[far]) ^ np.uint64(1 << (i - 1)))
        who.append(prints[far])
    return np.concatenate(where), np.concatenate(who)


def _joined(anchor: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``max_distance`` at the same anchor; rows come sorted by anchor."""
    left, right, step = [], [], 1
    at = np.flatnonzero(anchor[1:] == anchor[:-1])
    while len(at):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
        left.append(near)
        right.append(near + step)
        step += 1
        at = at[at + step < len(anchor)]
        at = at[anchor[at] == anchor[at + step]]
    if not left:
        return prints[:0], prints[:0]
    left, right, root = np.concatenate(left), np.concatenate(right), np.arange(len(prints))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved], prints[root[moved]]


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``max_distance`` (0 to 2) bits apart.

    Fingerprints that reach each other at an anchor are linked to the least
    of them there, not in all pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"anchors cover distances up to {MAX_DISTANCE}")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where, who = anchors(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.record_batch([pa.array(where.view(np.int64)), pa.array(who.view(np.int64))], ["anchor", "a"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where = who = np.zeros(0, np.uint64)
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns]
            where, who = np.concatenate([where, new[0]]), np.concatenate([who, new[1]])
            whole = np.searchsorted(where.view(np.int64), where.view(np.int64)[-1]) if len(where) else 0
            a, b = _joined(where[:whole], who[:whole], max_distance)
            where, who = where[whole:], who[whole:]
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
        a, b = _joined(where, who, max_distance)
        yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    met = prints.select("fingerprint").distinct().mapInArrow(spread, "anchor long, a long")
    return met.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compared, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id that can be reached over links between
    fingerprints at most ``max_distance`` bits apart, the document's own
    included.  Repeated rows stay and share a component; rows with a null id
    stay too, but give no component its name (a component of null ids only
    has a null name).  An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, id_column, text_column, words_per_shingle), "fingerprints")
    rooted = _rooted(prints, max_distance)
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = saved(rooted.join(names, "root").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint", "left").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _rooted(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint's smallest id ``first``, and the ``root`` that all fingerprints of its group share."""
    roots = smallest_reachable(near_links(prints, max_distance))
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    return saved(
        firsts.join(roots, firsts.fingerprint == roots.node, "left")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")),
        "rooted",
    )


def first_of_each_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents of ``docs``, all columns kept, without near copies.

    Of each group one row stays: that with the smallest id, a null id coming
    last, or one of them if several rows have that id.  Different texts under
    one id are different documents, and each can stay.
    """
    prints = saved(fingerprints(docs, id_column, text_column, words_per_shingle), "fingerprints")
    order = F.struct(F.col("first").isNull().alias("nameless"), "first", "fingerprint")
    chosen = _rooted(prints, max_distance).groupBy("root").agg(F.min(order).alias("s")).select("s.first", "s.fingerprint")
    times = prints.groupBy(F.col("id").alias("first")).agg(F.count(F.lit(1)).alias("times")).where("times > 1 or first is null")
    chosen = saved(chosen.join(times, chosen["first"].eqNullSafe(times["first"]), "left").select(chosen["first"], "fingerprint", "times"), "chosen")
    own, mark = unused(docs, "_own_id"), unused(docs, "_own_fingerprint")
    same_id = F.col(id_column).cast("long").eqNullSafe(F.col(own))
    kept = with_ids(docs, id_column, prints.select("id"), chosen.where("times is null").select("first"))
    shared = chosen.where("times is not null").select(F.col("first").alias(own), F.col("fingerprint").alias(mark))
    if not shared.head(1):
        return kept
    # An id alone doesn't tell these rows apart, so their fingerprints are worked out again.
    name = unused(docs, "_fingerprint")
    rows = docs.join(shared.select(own).distinct(), same_id, "left_semi")
    rows = with_text_result(rows, text_column, name, "long", lambda texts: _prints(texts, words_per_shingle))
    rows = rows.join(shared, same_id & (F.col(name) == F.col(mark)), "left_semi").dropDuplicates([id_column, name])
    return kept.unionByName(rows.drop(name))


def _prints(texts: list[str], words_per_shingle: int) -> pa.Array:
    return pa.array(np.array([fingerprint(t.encode(), words_per_shingle) for t in texts], np.uint64).view(np.int64))
