"""Whole-corpus byte-level BPE against the library, and back to the same bytes."""

import os
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from spotrank.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    parts = ["river", " stone", "  ", "\n", "\t\n ", "'s", "''s", "12", "٣", "中文", "é", "é", "<|endoftext|>", " ", "\x1c", "𲎰", "🙂", "!?"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(200)]
    texts += [None, "", " ", "a" * 5_000, "long text " * 150_000, texts[0], texts[0]]
    made = list(enumerate(texts))
    return [*made, made[3], (None, "no id"), (None, None)]


@pytest.mark.parametrize("block", [8_000_000, 300])
def test_ids_are_the_librarys_and_decode_to_the_text(spark, rows, ranks_file, monkeypatch, block):
    monkeypatch.setattr(byte_bpe, "_BLOCK", block)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.load_ranks(ranks_file), special_tokens={})
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in rows], "doc_id long, text string, block string, ids string").repartition(3)
    found = byte_bpe.encode(docs, ranks_file).withColumn("bytes", byte_bpe.decode(F.col("ids"), ranks_file)).collect()
    want = Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.bytes)) for r in found) == want


def test_letters_of_any_unicode_version_split_as_in_the_library(ranks_file):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.load_ranks(ranks_file), special_tokens={})
    split = byte_bpe._splitter(byte_bpe._newer_letters())
    characters = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x33000)]]
    for i in range(0, len(characters), 5_000):
        text = "".join(f"a{c}b1{c}1 {c}!{c}" for c in characters[i : i + 5_000])
        assert [n for w in split(text) for n in library.encode_ordinary(w)] == library.encode_ordinary(text)


def test_empty_and_null(spark, ranks_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(none, ranks_file).count() == 0
    lists = spark.createDataFrame([([15496],), ([],), (None,), ([995, 0],)], "ids array<int>").coalesce(1)
    assert [r[0] and bytes(r[0]) for r in lists.select(byte_bpe.decode(F.col("ids"), ranks_file)).collect()] == [b"Hello", b"", None, b" world!"]
