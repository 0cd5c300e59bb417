"""Web pages in WARC archives: writing, and reading back with segments put together.

Payloads are stored as HTTP responses in chunked transfer framing.  A response
longer than a segment is split over a first record and continuation records,
which name the first one as their origin.  The reader groups segments by
origin, orders them by number, checks the total length, and then removes the
chunk framing.  A page whose payload another page already has is stored as a
revisit record without the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.llm.frames import saved, spread, utf8
from recograph.llm.stores import new_file, opened
from recograph.session import work_path

_FILES = "file string, n_records long"
_PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def chunked(payload: bytes, size: int = 4096) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(p := payload[i : i + size]), p) for i in range(0, len(payload), size)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        at = line + 2
        if not size:
            return b"".join(parts)
        if len(body) < at + size + 2 or body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(body[at : at + size])
        at += size + 2


def record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record as its own gzip member."""
    head = {"WARC-Type": kind, **fields, "Content-Length": len(block)}
    # Control characters would end a header line early.
    lines = [f"{k}: " + re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(v)) for k, v in head.items() if v is not None]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(["WARC/1.1", *lines, "\r\n"]).encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def write_archives(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    segment_bytes: int = 16384,
    file_bytes: int = 1 << 25,
    least_revisit: int = 100,
) -> DataFrame:
    """Write every page to WARC archives; returns the list of files (``file``, ``n_records``).

    Of the pages with equal payloads of at least ``least_revisit`` bytes, the
    one with the smallest id is a response and the others revisit it.  Null
    html is an empty payload, a null url leaves the field out, and rows that
    repeat the response's id are responses too.
    """
    folder = work_path(pages.sparkSession, "archives")
    payload = utf8(F.col(html_column))
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
        payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
    )
    firsts = (
        rows.where(F.octet_length("payload") >= least_revisit)
        .groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first")
    )

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, done, out = TaskContext.get().partitionId(), 0, [], None
        for batch in batches:
            for page, url, payload, digest, first in zip(*(c for c in batch.columns)):
                page, first = page.as_py(), first.as_py()
                name = f"urn:page:{page}#{part}.{row}".replace("None", "null")
                row += 1
                if out is None:
                    out, path, size, count = opened(path := new_file(folder, ".warc.gz"), write=True), path, 0, 0
                fields = {"WARC-Record-ID": f"<{name}>", "WARC-Target-URI": url.as_py(), "WARC-Payload-Digest": f"sha256:{digest.as_py()}", "Content-Type": "application/http;msgtype=response"}
                head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                payload = payload.as_py()
                if first is not None and first != page:
                    fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    made = [record("revisit", fields, f"{head}Content-Length: {len(payload)}\r\n\r\n".encode())]
                else:
                    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
                    starts = range(0, len(block), segment_bytes)
                    made = [record("response", fields | ({"WARC-Segment-Number": 1} if len(starts) > 1 else {}), block[:segment_bytes])]
                    for number, at in enumerate(starts[1:], 2):
                        own = {"WARC-Record-ID": f"<{name}.{number}>", "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number}
                        own |= {"WARC-Segment-Total-Length": len(block)} if number == len(starts) else {}
                        made.append(record("continuation", own, block[at : at + segment_bytes]))
                for data in made:
                    out.write(data)
                    size, count = size + len(data), count + 1
                if size >= file_bytes:
                    out.close()
                    done.append((path, count))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.record_batch([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["file", "n_records"])

    joined = rows.join(firsts, "digest", "left").select("id", "url", "payload", "digest", "first")
    return saved(joined.mapInArrow(written, _FILES), "archive-files")


def _page_id(urn: str) -> int | None:
    found = re.match(r"<urn:page:(-?\d+|null)", urn)[1]
    return None if found == "null" else int(found)


def _page(fields: dict[str, str], block: bytes) -> dict:
    """The result row of a whole response or revisit record."""
    head, _, body = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "revisit":
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
    else:
        payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head) else body
        size = len(payload)
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
    refers = fields.get("warc-refers-to")
    return {
        "page_id": _page_id(fields["warc-record-id"]), "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["warc-type"], "refers_to": refers and _page_id(refers), "url": fields.get("warc-target-uri"),
    }


def assembled(parts: list[dict]) -> bytes:
    """The block of a segmented record from its segments, in any order."""
    parts = sorted(parts, key=lambda p: p["number"])
    if [p["number"] for p in parts] != list(range(1, len(parts) + 1)):
        raise ValueError(f"segments are missing: {[p['number'] for p in parts]}")
    block = b"".join(p["block"] for p in parts)
    if len(block) != parts[-1]["total"]:
        raise ValueError(f"segments have {len(block)} bytes, not {parts[-1]['total']}")
    return block


def read_archives(files: DataFrame) -> DataFrame:
    """One row per page in the archives that ``files`` lists.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256),
    ``record_type``, ``refers_to`` and ``url``.  Raises if a segment is missing, a length is
    wrong or a payload doesn't match its digest.
    """
    fields_type = pa.map_(pa.string(), pa.string())
    page_schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    part_schema = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("fields", fields_type), ("block", pa.binary())])
    both = pa.schema([("page", pa.struct(list(page_schema))), ("part", pa.struct(list(part_schema)))])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with opened(path) as file, gzip.open(file) as stream:
                    for fields, block in records(stream):
                        if number := fields.get("warc-segment-number"):
                            origin, total = fields.get("warc-segment-origin-id", fields["warc-record-id"]), fields.get("warc-segment-total-length")
                            rows.append({"part": {"origin": origin, "number": int(number), "total": total and int(total), "fields": list(fields.items()) if number == "1" else None, "block": block}})
                            held += len(block)
                        else:
                            rows.append({"page": _page(fields, block)})
                        if held > 1 << 24 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=both)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=both)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch.column(0):
                parts = parts.as_py()
                fields = next((dict(p["fields"]) for p in parts if p["fields"]), None)
                if fields is None:
                    raise ValueError("a continuation has no first segment")
                rows.append(_page(fields, assembled(parts)))
            yield pa.RecordBatch.from_pylist(rows, schema=page_schema)

    part = "struct<origin: string, number: int, total: long, fields: map<string, string>, block: binary>"
    read = saved(spread(files.select("file")).mapInArrow(parsed, f"page struct<{_PAGE}>, part {part}"), "archive-records")
    whole = read.where("page is not null").select("page.*")
    segments = read.where("part is not null").select("part.*")
    grouped = segments.groupBy("origin").agg(F.collect_list(F.struct("number", "total", "fields", "block")).alias("parts"))
    return whole.unionByName(grouped.select("parts").mapInArrow(joined, _PAGE))
