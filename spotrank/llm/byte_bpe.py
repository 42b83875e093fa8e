"""Byte-level BPE over a whole corpus: every distinct word is encoded once.

Texts are split into pre-tokens, which are merged independently of each other.  Words are
numbered within blocks of texts, so that a block shuffles each of its words once, with the
places where it stands kept as numbers beside its documents.  All blocks' words meet by word,
are encoded, and go back to their blocks, where the ids are put in place.
"""

from __future__ import annotations

import base64
import sys
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrank.llm.rows import small_batches

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK = 8_000_000  # characters of text that share a dictionary
_REMEMBERED = 300_000  # words whose ids a task keeps


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=2)
def _merges(path: str, pattern: str = SPLIT):
    import tiktoken

    return tiktoken.Encoding("file", pat_str=pattern, mergeable_ranks=load_ranks(path), special_tokens={})


@lru_cache(maxsize=1)
def _newer_letters() -> str:
    """Letters and digits that ``regex`` knows from a newer Unicode version than ``tiktoken``.

    They show by a vocabulary that joins "a" or "1" to the next byte if both share a pre-token.
    """
    import regex
    import tiktoken

    pairs = {bytes([a, b]): 256 + 256 * i + b for i, a in enumerate(b"a1") for b in range(256)}
    probe = tiktoken.Encoding("probe", pat_str=SPLIT, mergeable_ranks={bytes([b]): b for b in range(256)} | pairs, special_tokens={})
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, sys.maxunicode + 1)]))
    return "".join(
        c for kind, before in ((r"\p{L}", "a"), (r"\p{N}", "1")) for c in regex.findall(kind, every)
        if probe.encode_ordinary(before + c)[0] < 256
    )


@lru_cache(maxsize=1)
def _splitter(newer_letters: str):
    """text -> pre-tokens, as ``tiktoken`` splits it."""
    import regex

    pattern, newer = regex.compile(SPLIT), frozenset(newer_letters)

    def split(text: str) -> list[str]:
        if text.isascii() or newer.isdisjoint(text):
            return pattern.findall(text)
        plain = "".join("~" if c in newer else c for c in text)  # neither letter nor digit
        return [text[m.start() : m.end()] for m in pattern.finditer(plain)]

    return split


class _Numbers(dict):
    """word -> its number, in order of first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class _Block:
    """A run of texts with a dictionary of their words, ordered by the bucket that encodes each."""

    def __init__(self, key: str, ids: list, places: list[np.ndarray], numbers: dict[str, int], buckets: int):
        words = sorted(numbers)
        bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int64, len(words))
        order = np.argsort(bucket, kind="stable")
        self.words, self.bucket = [words[i] for i in order], bucket[order]
        number = np.empty(len(words), np.uint32)
        number[[numbers[w] for w in self.words]] = np.arange(len(words))
        self.ids, self.places = ids, [number[p] for p in places]
        self.key = f"{key}-{zlib.crc32(chr(0).join(self.words).encode())}"


def _blocks(batches: Iterator[pa.RecordBatch], newer_letters: str, buckets: int) -> Iterator[_Block]:
    split, part = _splitter(newer_letters), TaskContext.get().partitionId()
    ids, places, numbers, held, made = [], [], _Numbers(), 0, 0
    for batch in small_batches(batches):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            if held and held + len(text) > _BLOCK:
                yield _Block(f"{part}-{made}", ids, places, numbers, buckets)
                ids, places, numbers, held, made = [], [], _Numbers(), 0, made + 1
            words = split(text)
            ids.append(doc_id)
            places.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            held += len(text)
    if ids:
        yield _Block(f"{part}-{made}", ids, places, numbers, buckets)


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte plane by byte plane, which compresses well."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    planes = pa.decompress(data, 4 * count, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()


def _placed_words(newer_letters: str, buckets: int):
    """Each text's words by their numbers."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, newer_letters, buckets):
            for at in range(0, len(block.ids), 1000):
                some = block.places[at : at + 1000]
                yield pa.RecordBatch.from_pydict({
                    "block": [block.key] * len(some), "doc_id": pa.array(block.ids[at : at + 1000], pa.int64()),
                    "n_words": pa.array(map(len, some), pa.int64()), "words": [_packed(p) for p in some],
                })

    return place


def _dealt_words(newer_letters: str, buckets: int):
    """Each block's words, dealt by word."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, newer_letters, buckets):
            edges = np.flatnonzero(np.diff(block.bucket, prepend=-1, append=-1))
            for begin, end in zip(edges, edges[1:]):
                words = [w.encode() for w in block.words[begin:end]]
                yield pa.RecordBatch.from_pydict({
                    "block": [block.key], "bucket": [int(block.bucket[begin])], "n_words": [len(words)],
                    "n_bytes": [sum(map(len, words))], "lengths": [_packed(np.fromiter(map(len, words), np.int32, len(words)))],
                    "words": [pa.compress(b"".join(words), codec="zstd", asbytes=True)],
                })

    return deal


def _encoded_words(ranks_file: str):
    """Ids of the dealt words; a task meets every block's use of its words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge, known = _merges(ranks_file).encode_ordinary, {}

        def ids_of(word: bytes) -> bytes:
            if len(known) > _REMEMBERED:
                known.clear()
            known[word] = ids = array("i", merge(word.decode())).tobytes()
            return ids

        for batch in batches:
            for row in (r for some in small_batches([batch], 20) for r in some.to_pylist()):
                ends = np.cumsum(_unpacked(row["lengths"], row["n_words"])).tolist()
                text = pa.decompress(row["words"], row["n_bytes"], codec="zstd", asbytes=True)
                words = [text[a:b] for a, b in zip([0, *ends], ends)]
                found = [known.get(w) or ids_of(w) for w in words]
                ids = np.frombuffer(b"".join(found), np.int32)
                yield pa.RecordBatch.from_pydict({
                    "block": [row["block"]], "bucket": [row["bucket"]], "n_words": [row["n_words"]], "n_ids": [len(ids)],
                    "lengths": [_packed(np.fromiter(map(len, found), np.int32, len(found)) // 4)], "ids": [_packed(ids)],
                })

    return encode


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each (start, length), one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _reassemble(documents: pa.Table, words: pa.Table) -> pa.Table:
    """Ids of one block's documents, from the places and the ids of its words."""
    rows = sorted(words.to_pylist(), key=lambda row: row["bucket"])  # as the block orders its words
    flat = np.concatenate([np.zeros(0, np.int32), *[_unpacked(row["ids"], row["n_ids"]) for row in rows]])
    lengths = np.concatenate([np.zeros(0, np.int64), *[_unpacked(row["lengths"], row["n_words"]) for row in rows]])
    starts = np.cumsum(lengths) - lengths
    found = []
    for packed, count in zip(documents["words"], documents["n_words"]):
        places = _unpacked(packed.as_py(), count.as_py())
        found.append(flat[_spans(starts[places], lengths[places])])
    ends = np.cumsum([0, *map(len, found)])
    ids = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate(found), pa.int32()))
    return pa.table({"doc_id": documents["doc_id"], "ids": ids.cast(pa.list_(pa.int32()))})


def encode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids): the ids that ``tiktoken`` gives each whole text by the ranks in ``ranks_file``.

    There are no special tokens; their strings are ordinary text.  A null or empty text has no
    ids, repeated rows are encoded each, and other columns are ignored.  The documents are read
    twice, so they must come from a stored table or another plan that deals rows to tasks alike
    each time; otherwise a block misses its words and the job fails.
    """
    spark = documents.sparkSession
    newer, buckets = _newer_letters(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    placed = texts.mapInArrow(_placed_words(newer, buckets), "block string, doc_id long, n_words long, words binary")
    dealt = texts.mapInArrow(
        _dealt_words(newer, buckets), "block string, bucket long, n_words long, n_bytes long, lengths binary, words binary"
    )
    encoded = dealt.repartition("bucket").mapInArrow(
        _encoded_words(ranks_file), "block string, bucket long, n_words long, n_ids long, lengths binary, ids binary"
    )
    return placed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(_reassemble, "doc_id long, ids array<int>")


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes of a column of token ids; null for null.

    The table of tokens is bounded by the vocabulary, so it is joined on the map side.
    """

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        tokens = _token_bytes(ranks_file).take(lists.flatten())
        starts = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1)
        sizes = np.concatenate(([0], np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(lists), 0))))
        ends = pa.py_buffer(starts[sizes].tobytes())
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, ends, tokens.buffers()[2]])
        return pa.compute.if_else(lists.is_valid(), whole, None).cast(pa.binary())

    return joined(ids)


@lru_cache(maxsize=2)
def _token_bytes(ranks_file: str) -> pa.Array:
    """Bytes by token id; ids without a token are null."""
    tokens = {rank: token for token, rank in load_ranks(ranks_file).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())
