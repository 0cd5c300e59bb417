"""Token ids of a corpus in compact binary files, and back.

A file holds the ids of consecutive documents as one stream, cut into blocks
of ``BLOCK`` ids.  Blocks use patched frame-of-reference coding: the block's
minimum is subtracted, and the rest is packed at a width that a given share of
the values fits in.  Of the values that don't fit, the low bits are packed all
the same, and the high bits go to an exception list.

File layout: the blocks; an Arrow table of the documents (id, number of ids);
the byte positions at which blocks start (8 bytes each); then three 8-byte
numbers: the number of blocks, the table's position and the number of ids.
Block layout: minimum (4 bytes), number of values (4), number of exceptions
(4), width (4), packed bits, exception positions (4 each), high bits (4 each).
All numbers are little-endian.
"""

from __future__ import annotations

import array
import functools
import io
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recograph.llm.frames import saved, spread
from recograph.llm.stores import new_file, opened
from recograph.session import work_path

BLOCK = 1024


def pack(values: np.ndarray, share: float = 0.98) -> bytes:
    """One block: ``values`` (unsigned, below 2**32) packed at the width that ``share`` of them fit in."""
    low = values.min()
    rest = (values - low).astype("<u4")
    at = min(len(rest) - 1, int(share * len(rest)))
    width = int(np.partition(rest, at)[at]).bit_length()
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    over = np.flatnonzero(rest >> width) if width < 32 else np.zeros(0, int)
    head = np.array([low, len(rest), len(over), width], "<u4")
    return b"".join([head.tobytes(), np.packbits(bits, bitorder="little").tobytes(), over.astype("<u4").tobytes(), (rest[over] >> width).tobytes()])


def unpack(block: bytes) -> np.ndarray:
    """The values of one block."""
    low, count, over, width = (int(x) for x in np.frombuffer(block, "<u4", 4))
    size = -(-count * width // 8)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(block, np.uint8, size, 16), count=count * width, bitorder="little").reshape(count, width)
    values = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    if over:
        at, high = np.frombuffer(block, "<u4", 2 * over, 16 + size).reshape(2, over)
        values[at] |= high << np.uint32(width)
    return values + np.uint32(low)


class TokenWriter:
    """Writes documents' ids to one file; memory holds a block and 16 bytes a document."""

    def __init__(self, path: str):
        self.path, self.out, self.at, self.total = path, opened(path, write=True), 0, 0
        self.starts: list[int] = []
        self.ids: list[int | None] = []
        self.counts: list[int] = []
        self.rest = np.zeros(0, np.uint32)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.counts.append(len(ids))
        self.total += len(ids)
        self.rest = np.concatenate([self.rest, ids])
        whole = len(self.rest) // BLOCK * BLOCK
        for i in range(0, whole, BLOCK):
            self.starts.append(self.at)
            self._put(pack(self.rest[i : i + BLOCK]))
        self.rest = self.rest[whole:]

    def close(self) -> dict:
        if len(self.rest):
            self.starts.append(self.at)
            self._put(pack(self.rest))
        index, buffer = self.at, io.BytesIO()
        docs = pa.table({"id": pa.array(self.ids, pa.int64()), "n_tokens": pa.array(self.counts, pa.int64())})
        with pa.ipc.new_stream(buffer, docs.schema) as out:
            out.write_table(docs)
        self._put(buffer.getvalue())
        self._put(np.array([*self.starts, len(self.starts), index, self.total], "<u8").tobytes())
        self.out.close()
        return {"file": self.path, "n_docs": len(self.ids), "n_tokens": self.total}


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document id, its token ids) in file order, holding one document at a time."""
    with opened(path) as file:
        size = file.size()
        file.seek(size - 24)
        blocks, index, _ = (int(x) for x in np.frombuffer(file.read(24), "<u8"))
        file.seek(index)
        tail = file.read(size - 24 - index)
        starts = [int(x) for x in np.frombuffer(tail[len(tail) - 8 * blocks :], "<u8")] + [index]
        docs = pa.ipc.open_stream(tail[: len(tail) - 8 * blocks]).read_all()
        file.seek(0)
        at, held, ready = 0, [], 0
        for doc_id, count in zip(docs["id"].to_pylist(), docs["n_tokens"].to_pylist()):
            while ready < count:
                held.append(unpack(file.read(starts[at + 1] - starts[at])))
                ready += len(held[-1])
                at += 1
            ids = np.concatenate(held) if held else np.zeros(0, np.uint32)
            yield doc_id, ids[:count]
            held, ready = [ids[count:]], ready - count


#: Byte-level vocabularies write each byte as a character: printable ones as themselves, the others from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_CHARACTERS = dict(zip(sorted(set(range(256)) - _PRINTED), range(256, 512)))
_CHARACTERS_OF_SPACE = chr(_CHARACTERS[32])


#: White space as the tokenizer's split pattern sees it, and the parts of a text that it never joins:
#: a word with the white space before it.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+$")


class TextEncoder(dict):
    """Encodes texts, remembering the ids (as bytes) of their parts.

    No token of this family of tokenizers reaches from a word to the white
    space after it, so words can be encoded one by one, together with the
    white space before them.  Where that is always one space or line break,
    which is quick to see, words are looked up without the space.  Texts that
    hold a special token's string are encoded whole.  The memory forgets all
    when it is full.
    """

    def __init__(self, tokenizer_file: str, most: int = 1_000_000):
        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_file), most
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.marks: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _coded(self, text: str) -> bytes:
        return array.array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        """The ids of a word with any white space before it."""
        if part[0] == " " and part[1:].isalpha():
            return self[part[1:]]
        if part not in self.parts:
            if len(self.parts) >= self.most:
                self.parts.clear()
            self.parts[part] = self._coded(part)
        return self.parts[part]

    def _letters(self, piece: str) -> bytes:
        """The ids of letters with or without a space before them: one piece, which the model takes as it is."""
        if piece.isascii():
            piece = piece.replace(" ", _CHARACTERS_OF_SPACE)
        else:
            piece = piece.encode().decode("latin-1").translate(_CHARACTERS)
        return array.array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        bare = word.rstrip(string.punctuation)
        marks = word[len(bare) :]  # marks after letters are a piece of their own
        if marks and bare.isalpha():
            found = self[bare] + self._mark(marks)
        elif bare.isalpha():
            found = self._letters(f" {bare}")
        elif bare[:1] == "\n" and bare[1:].isalpha():
            found = self._mark("\n") + self._letters(bare[1:]) + (self._mark(marks) if marks else b"")
        elif not word or word[-1].isspace() or word[word[0] == "\n"].isspace():
            raise ValueError("white space meets white space")
        else:
            found = self._coded(word if word[0] == "\n" else f" {word}")
        self[word] = found
        return found

    def _mark(self, marks: str) -> bytes:
        if marks not in self.marks:
            if len(self.marks) >= self.most:
                self.marks.clear()
            self.marks[marks] = self._coded(marks)
        return self.marks[marks]

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.frombuffer(self._coded(text), "<u4")
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if not first or first[-1].isspace():
                raise ValueError("white space comes first")
            found = b"".join([self._part(first), *map(self.__getitem__, words)])
        except ValueError:
            found = b"".join(map(self._part, _PARTS.findall(text)))
        return np.frombuffer(found, "<u4")


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> TextEncoder:
    """The worker process's encoder, kept between tasks."""
    return TextEncoder(tokenizer_file)


def write_tokens(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0, file_tokens: int = 1 << 24
) -> DataFrame:
    """Encode whole texts and write their ids to files in ascending id order; returns the list of files.

    ``tokenizer_file`` is a byte-level BPE tokenizer that keeps a space with the
    word after it; every executor must be able to open it.  A special token's
    string in a text becomes that token, as the library has it by default.
    ``end_id`` follows each document's ids.  Null texts are empty, null ids come first, and
    repeated rows are written each.  Result: ``part``, ``number``, ``file``,
    ``n_docs`` and ``n_tokens``, files in corpus order by (part, number).
    """
    folder = work_path(docs.sparkSession, "tokens")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, files, out = _encoder(tokenizer_file), np.array([end_id], "<u4"), [], None
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                out = out or TokenWriter(new_file(folder, ".pfor"))
                out.add(doc_id.as_py(), np.concatenate([encoder.encode(text.as_py() or ""), end]))
                if out.total >= file_tokens:
                    files.append(out.close())
                    out = None
        if out:
            files.append(out.close())
        part = TaskContext.get().partitionId()
        rows = [{"part": part, "number": i, **f} for i, f in enumerate(files)]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return saved(ordered.mapInArrow(written, "part int, number int, file string, n_docs long, n_tokens long"), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Decode the files that ``write_tokens`` lists: ``id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before this one, and the
    checksum is over the ids as little-endian 32-bit numbers.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found: list[tuple] = []
                for doc_id, ids in read_file(path):
                    found.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return spread(starts).mapInArrow(decoded, "id long, start long, n_tokens long, ids_crc32 long")
