"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes is dealt to a shard by its anchor: the smallest hash among
its inner strings of ``GRAM`` bytes.  Equal strings have equal anchors, so they meet, and
neighbouring strings mostly share theirs, so they travel as one fragment of text.  Anchors
that occur once can't belong to a repeated string and stay at home.  Each shard sorts its
fragments' suffixes; two suffixes that share ``LENGTH`` bytes are a repeated string.

An anchor whose fragments are too many for one suffix array is split over several shards.
These merge by searching each other's sorted strings, dealt anew by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrank.llm.rows import row_key, small_batches
from spotrank.llm.suffix_array import repeated_starts
from spotrank.session import cut_lineage

LENGTH = 400
GRAM = 128
_LONGEST = 512  # string starts in one fragment
_SHARD = 1_000_000  # bytes in one suffix array
_FACTOR = 0x9E3779B97F4A7C15


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` (a power of two) bytes from each place on."""
    code, factor, width = data.astype(np.uint64) + np.uint64(1), _FACTOR, 1
    while width < gram:
        code = code[:-width] * np.uint64(factor) + code[width:]
        factor, width = factor * factor % (1 << 64), width * 2
    code ^= code >> np.uint64(29)
    code *= np.uint64(0xBF58476D1CE4E5B9)
    return code ^ code >> np.uint64(32)


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of the ``width`` values from each place on."""
    reach, left = 1, values
    while reach * 2 <= width:
        left = best(left[:-reach], left[reach:])
        reach *= 2
    return best(left[: len(values) - width + 1], left[width - reach :][: len(values) - width + 1])


def anchor_runs(text: bytes, length: int = LENGTH, gram: int = GRAM) -> list[tuple[int, int, int, int]]:
    """(anchor, start, n, times): runs of n string starts with one anchor, which occurs
    ``times`` times in them."""
    if len(text) < length:
        return []
    codes = _gram_hashes(np.frombuffer(text, np.uint8), gram)
    width = length - gram + 1
    anchors = _sliding(codes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, anchors, edge]), width, np.maximum) == codes)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    ends = np.append(starts[1:], len(anchors))
    values, value = np.unique(codes[chosen], return_inverse=True)
    places, mine = np.sort(value << 32 | chosen), np.searchsorted(values, anchors[starts]) << 32
    times = np.searchsorted(places, mine | ends + width - 1) - np.searchsorted(places, mine | starts)
    rows = []
    for anchor, a, b, n in zip(anchors[starts].view(np.int64).tolist(), starts.tolist(), ends.tolist(), times.tolist(), strict=True):
        rows += [(anchor, at, min(_LONGEST, b - at), n) for at in range(a, b, _LONGEST)]
    return rows


_KINDS = {
    "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string(),
    "array<int>": pa.list_(pa.int32()),
}


def _each(rows: DataFrame, read: str, make: str, rule) -> DataFrame:
    """The rows (columns ``make``) that ``rule(*values of the columns read)`` yields for each row."""
    read, columns = read.split(), [c.split(" ") for c in make.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [row for values in zip(*(batch[c].to_pylist() for c in read), strict=True) for row in rule(*values)]
            if found:
                values = zip(zip(*found, strict=True), columns, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(v, _KINDS[kind]) for v, (_, kind) in values], [c for c, _ in columns])

    return rows.select(*read).mapInArrow(run, make)


def _spans(starts: np.ndarray, length: int) -> list[int]:
    """The bytes that strings from ``starts`` on cover: begin, end, begin, end, and so on."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)] + length], 1).ravel().tolist()


def _fragments(text: str, runs: list[dict]) -> Iterator[tuple[dict, bytes, bytes]]:
    """(run, digest, bytes) of each run of a text."""
    data = text.encode()
    for r in runs:
        cut = data[r["start"] : r["start"] + r["n"] - 1 + LENGTH]
        yield r, blake2b(cut, digest_size=16).digest(), cut


def _search_shards(fragments: DataFrame) -> DataFrame:
    """(digest, spans): repeated strings in fragments whose anchors fit into one suffix array."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes, bytes, int]] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "digest", "fragment", "copies")), strict=True):
                if size > _SHARD and row[0] != held[-1][0]:
                    yield _search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield _search(held)

    columns = fragments.select("anchor", "digest", "fragment", "copies")
    return columns.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "digest binary, spans array<int>")


def _search(rows: list[tuple[int, bytes, bytes, int]]) -> pa.RecordBatch:
    found = repeated_starts([r[2] for r in rows], LENGTH)
    spans = [[0, len(r[2])] if r[3] > 1 else _spans(f, LENGTH) for r, f in zip(rows, found, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array([r[1] for r in rows], pa.binary()), pa.array(spans, pa.list_(pa.int32()))], ["digest", "spans"])


def _merge_split_anchors(fragments: DataFrame) -> DataFrame:
    """(digest, spans): repeated strings in fragments of anchors that are split over shards.

    Each string goes by its own digest, so that no task gets all strings of an anchor.
    """

    def strings(digest: bytes, fragment: bytes, copies: int) -> Iterator[tuple[bytes, bytes, int, int]]:
        if copies > 1:
            yield digest, digest, -1, 2
        for at in range(len(fragment) - LENGTH + 1):
            yield blake2b(fragment[at : at + LENGTH], digest_size=16).digest(), digest, at, copies

    dealt = cut_lineage(_each(fragments, "digest fragment copies", "string binary, digest binary, start int, copies int", strings), "strings")
    repeated = dealt.groupBy("string").agg(F.sum("copies").alias("times")).where("times > 1").select("string")
    starts = dealt.join(repeated, "string").groupBy("digest").agg(F.array_sort(F.collect_list("start")).alias("starts"))
    sizes = fragments.select("digest", F.octet_length("fragment").alias("size"))

    def cover(digest: bytes, starts: list[int], size: int) -> Iterator[tuple[bytes, list[int]]]:
        yield digest, [0, size] if starts[0] < 0 else _spans(np.array(starts), LENGTH)

    return _each(starts.join(sizes, "digest"), "digest starts size", "digest binary, spans array<int>", cover)


def repeated_fragments(texts: DataFrame) -> DataFrame:
    """(digest, spans) of all fragments of ``texts`` (text, runs, copies) that hold repeated strings."""

    def cut(text: str, runs: list[dict], copies: int) -> Iterator[tuple]:
        return ((r["anchor"], digest, data, copies, r["times"] > 1) for r, digest, data in _fragments(text, runs))

    pieces = _each(texts, "text runs copies", "anchor long, digest binary, fragment binary, copies int, inner boolean", cut)
    distinct = cut_lineage(
        pieces.groupBy("anchor", "digest", "fragment").agg(F.sum("copies").cast("int").alias("copies"), F.max("inner").alias("inner")), "fragments"
    )
    sizes = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("others"), F.sum(F.octet_length("fragment")).alias("size"))
    sized = distinct.join(sizes, "anchor")
    alone = (F.col("others") == 1) & ~F.col("inner")
    whole = sized.where(alone & (F.col("copies") > 1)).select("digest", F.array(F.lit(0), F.octet_length("fragment")).alias("spans"))
    shards = _search_shards(sized.where(~alone & (F.col("size") <= _SHARD)))
    split = _merge_split_anchors(sized.where(~alone & (F.col("size") > _SHARD)))
    return whole.unionByName(shards).unionByName(split).where(F.size("spans") > 0)


def find_repeated_strings(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept_sha256): what stays of each text without its repeated bytes.

    A byte goes if a string of 400 bytes that covers it also starts elsewhere in the corpus,
    in the same or another text; matches never cross texts.  ``removed`` has the maximal
    spans that go, as begin, end, begin, end, and so on, in bytes of the UTF-8 text.  A null text counts
    as empty.  Equal texts, repeated rows too, are repeated as a whole; other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), *row_key(), F.xxhash64(F.lit(1), text).alias("_u"))
    key = ["_t", "_u"]
    copies = rows.groupBy(*key).agg(F.min("_d").alias("_d"), F.count(F.lit(1)).cast("int").alias("copies"))

    def runs_of(d: int, t: int, u: int, text: str) -> Iterator[tuple]:
        return ((d, t, u, *run) for run in anchor_runs(text.encode()))

    runs = cut_lineage(
        _each(rows, "_d _t _u text", "_d long, _t long, _u long, anchor long, start int, n int, times int", runs_of), "runs"
    )
    shared = runs.groupBy("anchor").agg(F.sum("times").alias("all")).where("all > 1").select("anchor")
    live = runs.join(shared, "anchor").join(copies, ["_d", *key])
    lists = live.groupBy("_d", *key, "copies").agg(F.collect_set(F.struct("anchor", "start", "n", "times")).alias("runs"))
    texts = cut_lineage(rows.select("_d", *key, "text").join(lists, ["_d", *key]), "texts")

    def places(t: int, u: int, text: str, runs: list[dict]) -> Iterator[tuple]:
        return ((t, u, digest, r["start"]) for r, digest, _ in _fragments(text, runs))

    placed = _each(texts, "_t _u text runs", "_t long, _u long, digest binary, start int", places)
    moved = F.transform("spans", lambda at: at + F.col("start"))
    found = placed.join(repeated_fragments(texts), "digest").groupBy(*key).agg(F.collect_list(moved).alias("spans"))

    def keep(t: int, u: int, text: str, spans: list[list[int]]) -> Iterator[tuple]:
        data, removed = text.encode(), []
        for a, b in sorted((s[i], s[i + 1]) for s in spans for i in range(0, len(s), 2)):
            if removed and a <= removed[-1]:
                removed[-1] = max(removed[-1], b)
            else:
                removed += [a, b]
        edges = [0, *removed, len(data)]
        kept = b"".join(data[edges[i] : edges[i + 1]] for i in range(0, len(edges), 2))
        yield t, u, removed, sha256(kept).hexdigest()

    cleaned = _each(texts.join(found, key), "_t _u text spans", "_t long, _u long, removed array<int>, kept string", keep)
    whole = rows.select("doc_id", *key, F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    return whole.join(cleaned.dropDuplicates(key), key, "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        F.coalesce("kept", "whole").alias("kept_sha256"),
    )
