"""Removing long strings that occur more than once anywhere in a corpus, to the byte.

A suffix array would find them by prefix doubling: rank all positions by a
short string, then by strings of twice the length, dropping positions as soon
as their string is unique and stopping past the threshold.  Here the same is
done on few positions.  Every string of the threshold's length chooses one
anchor inside it, by content alone, so equal strings choose equal anchors.
The strings that share an anchor start in one run, about 75 in a row, and the
run is what gets ranked:

1. by the anchor's 50 bytes: where these are unique, so is all around them;
2. by the whole text that the run covers: where it repeats, all its strings do;
3. by the single strings of the threshold's length, for the few runs whose
   anchor repeats and whose text doesn't, such as those at the end of a copy.

Ranks are 64-bit hashes, so equal ranks mean equal strings up to a chance of
about n**2 / 2**65 for n of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.llm.frames import saved, utf8
from recograph.llm.rolling import RunningHash, mixed

_ANCHOR = 50
#: Hashing needs some 80 times these bytes, in every Python worker of an executor.
_BATCH_BYTES = 1 << 18


def runs(texts: list[bytes], length: int, anchor: int = _ANCHOR) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes that share an anchor, over all texts.

    Parallel arrays: text, first start, number of starts, hash of the anchor,
    hash of the text covered.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashed = RunningHash(data)
    grams = hashed.every(anchor)
    # The least hash in each window, the leftmost if there are several.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - anchor + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(at)]
    start = np.flatnonzero(np.arange(len(at)) + length <= bounds[text + 1])
    at, text = at[start], text[start]
    if not len(start):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    new = np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])]
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(start)])
    begin = start[first]
    return text[first], begin - bounds[text[first]], count, grams[at[first]], hashed.parts(begin, begin + count - 1 + length)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """(document keys, texts) in parts of about ``_BATCH_BYTES``, or one text."""
    for batch in batches:
        keys, texts, held, at = batch.column(0).to_numpy(zero_copy_only=False), [], 0, 0
        for i, text in enumerate(batch.column(1)):
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= _BATCH_BYTES or i == batch.num_rows - 1:
                yield keys[at : i + 1], texts
                texts, held, at = [], 0, i + 1


def _places(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mixed(docs.view(np.uint64) + starts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _all_runs(texts: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, part in _batches(batches):
            text, start, count, anchor, covered = runs(part, length)
            docs = keys[text]
            yield pa.record_batch(
                [_signed(docs), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), _signed(anchor), _signed(covered), _signed(_places(docs, start))],
                ["doc", "start", "count", "anchor", "covered", "place"],
            )

    return texts.mapInArrow(found, "doc long, start int, count int, anchor long, covered long, place long")


def _bitmap(places: DataFrame, most_bits: int) -> tuple[np.ndarray, int]:
    """A bit for each place, by its hash: at least 16 bits a place up to ``most_bits`` in all."""
    bits = min(most_bits, max(20, (16 * places.count()).bit_length()))
    position = F.shiftrightunsigned("place", 64 - bits)
    words = places.select(position.alias("p")).select(
        F.shiftright("p", 6).alias("word"), F.expr("shiftleft(1L, cast(p & 63 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64), bits


def _open_texts(texts: DataFrame, places: DataFrame, length: int, most_bits: int) -> DataFrame:
    """The covered text of the runs at ``places``.

    A bitmap of fixed size tells the tasks which runs to send, so that texts
    need no shuffle; a few runs too many do no harm.
    """
    spark = texts.sparkSession
    table, bits = _bitmap(places, most_bits)
    shared = spark.sparkContext.broadcast(table)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for keys, part in _batches(batches):
            text, start, count, anchor, covered = runs(part, length)
            at = _places(keys[text], start) >> np.uint64(64 - bits)
            here = np.flatnonzero(table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1))
            pieces = [part[t][s : s + n - 1 + length] for t, s, n in zip(text[here].tolist(), start[here].tolist(), count[here].tolist())]
            yield pa.record_batch(
                [_signed(keys[text[here]]), pa.array(start[here].astype(np.int32)), _signed(anchor[here]), _signed(covered[here]), pa.array(pieces, pa.binary())],
                ["doc", "start", "anchor", "covered", "piece"],
            )

    return texts.mapInArrow(found, "doc long, start int, anchor long, covered long, piece binary")


def _windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, offset, hash) of every string of ``length`` bytes in the pieces."""
    sizes = np.array([len(p) for p in pieces])
    hashes = RunningHash(np.frombuffer(b"".join(pieces), np.uint8)).every(length)
    begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return piece, offset, hashes[begins[piece] + offset]


def _spans(doc: np.ndarray, start: np.ndarray, length: int) -> pa.RecordBatch:
    """Strings that start at ``start`` as spans, those of neighbouring starts joined."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)]) if len(doc) else np.zeros(0, int)
    last = np.r_[new[1:] - 1, len(doc) - 1] if len(doc) else new
    return pa.record_batch([_signed(doc[new]), pa.array(start[new].astype(np.int32)), pa.array((start[last] + length).astype(np.int32))], ["doc", "start", "end"])


def _compared(opened: DataFrame, length: int, most_together: int) -> DataFrame:
    """Spans of the strings that occur twice in the runs of one anchor.

    Runs of an anchor are compared in one task; where there are more than
    ``most_together``, their strings are counted one by one instead, which
    Spark can spread over tasks.
    """
    opened = saved(opened, "open-runs")
    many = opened.groupBy("anchor").count().where(F.col("count") > most_together).select("anchor", F.lit(True).alias("many"))
    opened = opened.join(many, "anchor", "left")

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(part: pa.Table) -> pa.RecordBatch:
            piece, offset, hashes = _windows(part["piece"].to_pylist(), length)
            times = part["times"].to_numpy()[piece]
            _, at = np.unique(hashes, return_inverse=True)
            here = np.bincount(at, weights=times)[at] > 1
            return _spans(part["doc"].to_numpy()[piece[here]], part["start"].to_numpy()[piece[here]] + offset[here], length)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column(0).to_numpy()
            whole = int(np.flatnonzero(anchors == anchors[-1])[0])  # the last anchor may go on in the next batch
            if whole or held and held[-1].column(0)[-1].as_py() != anchors[0]:
                yield repeated(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield repeated(pa.Table.from_batches(held))

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = pa.Table.from_batches([batch.slice(i, 2000)])
                piece, offset, hashes = _windows(part["piece"].to_pylist(), length)
                columns = [part["doc"].to_numpy()[piece], (part["start"].to_numpy()[piece] + offset).astype(np.int32), part["times"].to_numpy()[piece]]
                yield pa.record_batch([_signed(hashes), *map(pa.array, columns)], ["string", "doc", "start", "times"])

    columns = ["anchor", "doc", "start", "times", "piece"]
    few = opened.where("many is null").select(*columns).repartition("anchor").sortWithinPartitions("anchor")
    strings = opened.where("many").select(*columns).mapInArrow(
        lambda batches: apart(b.select(columns) for b in batches), "string long, doc long, start int, times int")
    twice = strings.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1").select("string")
    spread = strings.join(twice, "string").select("doc", "start", (F.col("start") + length).alias("end"))
    return few.mapInArrow(together, "doc long, start int, end int").unionByName(spread)


def repeated_spans(texts: DataFrame, length: int, most_bits: int = 31, most_together: int = 2000) -> DataFrame:
    """Spans (``doc``, ``start``, ``end``) that strings of ``length`` bytes cover which start more than once in ``texts``.

    ``texts`` has a ``doc`` key and the ``text`` as bytes.
    """
    found = _all_runs(texts, length)
    kinds = saved(found.groupBy("anchor", "covered").agg(F.count(F.lit(1)).alias("times"), F.min("place").alias("place")), "runs")
    repeated = kinds.where("times > 1").select("covered").distinct()
    whole = found.join(repeated, "covered", "left_semi").select("doc", "start", (F.col("start") + F.col("count") - 1 + length).alias("end"))

    # Anchors with several texts around them: one run of each text is compared string by string.
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("anchor")
    compared = saved(kinds.join(several, "anchor", "left_semi").select("place", F.least("times", F.lit(2)).cast("int").alias("times"), "anchor", "covered"), "open")
    pieces = _open_texts(texts, compared.select("place"), length, most_bits)
    opened = pieces.join(compared.select("anchor", "covered", "times"), ["anchor", "covered"])
    return whole.unionByName(_compared(opened, length, most_together))


def without_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the bytes that a repeated string of ``length`` bytes covers.

    All occurrences go, the first one too.  Strings are judged on the texts
    as given, within and across documents, and never reach over the end of a
    text.  Columns: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept`` (the remaining bytes).  Null texts are empty;
    repeated rows remove each other's text.
    """
    if length <= _ANCHOR:
        raise ValueError(f"length must be over {_ANCHOR} bytes")
    text = utf8(F.col(text_column))
    keyed = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    spans = repeated_spans(keyed.select("doc", "text"), length)
    spans = saved(spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, kept, at, removed, count = text.as_py(), [], 0, 0, 0
                end = -1
                for start, stop in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if start > end:
                        kept.append(text[at:start])
                        count += 1
                    if stop > end:
                        removed += stop - max(start, end)
                        at = end = stop
                kept.append(text[at:])
                rows.append((len(text), removed, count, b"".join(kept)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.record_batch([batch.column(0), *columns] if rows else [batch.column(0), *(pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.select(F.col(id_column).alias("id")).schema["id"].dataType.simpleString()
    return keyed.join(spans, "doc", "left").select("id", "text", "spans").mapInArrow(
        cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")

