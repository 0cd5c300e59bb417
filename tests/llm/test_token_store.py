import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from recograph.llm import token_store

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no byte_bpe_50k.json")


def test_blocks_round_trip():
    rng = np.random.default_rng(2)
    for values in ([0], [7] * 50, [0, 2**32 - 1, 5], rng.integers(0, 50_000, 1024), np.r_[rng.integers(900, 1000, 1000), [2**31, 40_000]]):
        values = np.array(values, np.uint32)
        assert (token_store.unpack(token_store.pack(values)) == values).all()
    narrow = np.r_[np.arange(1000, 2000), [4_000_000_000]].astype(np.uint32)
    assert len(token_store.pack(narrow)) < 1001 * 11 / 8 + 40  # one outlier does not widen the block


@needs_vocabulary
def test_documents_round_trip(spark):
    texts = {0: "Hello  world\n\n  it's 42!", 3: None, 1: "", 2: "ünï <|endoftext|> \t x" * 700, 9: "word " * 5000, 7: "it's''s ?'ll 　  a", None: "no id"}
    docs = spark.createDataFrame([*texts.items(), (9, "again")], "doc_id long, text string").withColumn("ids", docs_column())
    files = token_store.write_tokens(docs, VOCABULARY, file_tokens=3000)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = sorted(map(tuple, token_store.read_tokens(files).collect()), key=lambda r: r[1])
    assert [r[0] for r in rows] == [None, 0, 1, 2, 3, 7, 9, 9]
    start = 0
    for doc_id, at, count, crc in rows:
        assert at == start
        options = [texts[doc_id]] + ["again"] * (doc_id == 9)
        coded = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in options]
        assert (count, crc) in [(len(c), zlib.crc32(c.tobytes())) for c in coded]
        start += count
    assert token_store.read_tokens(token_store.write_tokens(docs.limit(0), VOCABULARY)).count() == 0


def docs_column():
    from pyspark.sql import functions as F

    return F.lit(1)


@needs_vocabulary
def test_any_text_gives_the_library_s_ids():
    rng, tokenizer, encoder = random.Random(4), Tokenizer.from_file(VOCABULARY), token_store.TextEncoder(VOCABULARY, most=50)
    parts = ["it's", "don", "'t", "Größe", "42", "!", "?!", "x", "\x1c", "\u200b", "日本", ".", ",", "<|endoftext|>", "'", "a.b", "\x85", "\xa0", "\u3000", "e\u0301"]
    for n in range(3000):
        space = [" ", " ", " ", "\n"] if n % 2 else [" ", "  ", "\n", "\t", "\r\n", "", "\n\n", "\x0b"]
        text = "".join(rng.choice(parts[: 12 if n % 3 else None]) + rng.choice(space) for _ in range(rng.randrange(12)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
