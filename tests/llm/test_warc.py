import hashlib
import io

import pytest

from recograph.llm import warc


def test_chunk_framing_round_trip():
    for payload in (b"", b"x", b"\r\n0\r\n\r\n" * 3000):
        assert warc.unchunked(warc.chunked(payload)) == payload
    assert warc.unchunked(b"3;name=value\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc")


def test_segments_are_checked():
    parts = [{"number": 2, "total": 5, "block": b"de"}, {"number": 1, "total": None, "block": b"abc"}]
    assert warc.assembled(parts) == b"abcde"
    with pytest.raises(ValueError):
        warc.assembled(parts[:1])
    with pytest.raises(ValueError):
        warc.assembled([parts[0] | {"total": 6}, parts[1]])


def test_truncated_records_raise():
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")))


def test_pages_round_trip(spark):
    same, long = "<p>" + "same é" * 40, "<b>long</b>" * 9000
    pages = [(4, "http://a.example/x\r\ny", same), (2, None, same), (9, "u", same), (1, "u", "short"), (3, "u", "short"),
             (5, "u", None), (6, "u", ""), (7, "u", long), (8, "u", long + "!"), (8, "u", long + "!"), (None, "u", "no id"), (None, "u", same)]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int")
    files = warc.write_archives(frame, segment_bytes=5000)
    got = sorted((tuple(r)[:5] for r in warc.read_archives(files).collect()), key=str)
    want = []
    for page, _, html in pages:
        data = (html or "").encode()
        refers = 2 if html == same and page != 2 else None
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers))
    assert got == sorted(want, key=str)
    assert files.agg({"n_records": "sum"}).first()[0] > 3 * 20  # the long pages have many segments
    assert warc.read_archives(warc.write_archives(frame.limit(0))).count() == 0
