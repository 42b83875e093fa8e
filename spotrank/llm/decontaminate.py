"""Finding benchmark passages in a corpus, exact or lightly edited.

A passage of n characters with at most k edits keeps at least n + 1 - q(k + 1) of its
q-grams, and all of them lie within k + 1 neighbouring diagonals of the (text, passage)
plane.  So each text's shared q-grams are counted in overlapping diagonal bands, bands with
too few are dropped, and the rest is verified by an alignment within the band.

Letters are compared without case, and anything between letters and digits as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrank.session import cut_lineage

Q = 8
SHORTEST = Q  # normalised characters; shorter items say too little to recognise
SHORTEST_EDITED = 24  # shorter items are only found unedited, as whole words
_BLOCK_CHARS = 2_000_000  # of benchmark text broadcast at a time
_FILTER_BITS = 20
_PAIRS = 1 << 17  # of equal q-grams looked at together
_EDIT = 1 << 32  # the weight of an edit beside a place
_SPACE = 32


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """By code point below U+10000: its lower-case form, or a space for what is no letter or digit."""
    chars = [chr(c) for c in range(1 << 16)]
    return np.array([ord(c.lower()) if c.isalnum() and len(c.lower()) == 1 else ord(c) if c.isalnum() else _SPACE for c in chars], np.uint32)


def normalise(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(characters, places): the normalised text and where each character stood in ``text``."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    folded = np.where(chars < 1 << 16, _folding()[np.minimum(chars, 0xFFFF)], chars)
    gap = folded == _SPACE
    places = np.flatnonzero(~gap | ~np.concatenate(([True], gap[:-1])))
    if len(places) and gap[places[-1]]:
        places = places[:-1]
    return folded[places], places


def qgram_codes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit code of the Q characters from each place on."""
    code, factor = chars.astype(np.uint64), 0x9E3779B97F4A7C15
    width = 1
    while width < Q:
        code = code[:-width] * np.uint64(factor) + code[width:]
        factor = factor * factor % (1 << 64)
        width *= 2
    return code * np.uint64(0xD6E8FEB86659FD93)


class PassageIndex:
    """The q-grams of one block of benchmark items, ready for look-ups."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        found = [(i, normalise(t)[0]) for i, t in items]
        self.items = [(i, t) for i, t in found if len(t) >= SHORTEST]
        sizes = np.array([len(t) for _, t in self.items], np.int64)
        self.budgets = np.minimum((sizes * edit_share).astype(np.int64), sizes // Q - 1)
        self.budgets[sizes < SHORTEST_EDITED] = 0
        self.needed = sizes + 1 - Q * (self.budgets + 1)
        codes = [qgram_codes(t) for _, t in self.items]
        all_codes = np.concatenate([*codes, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([*(np.arange(len(c)) for c in codes), np.zeros(0, np.int64)]).astype(np.int64)
        # Equal q-grams in a row, as in a line of dashes, are one entry with a length.
        new = place == 0
        new[1:] |= all_codes[1:] != all_codes[:-1]
        begins = np.flatnonzero(new)
        turn = np.argsort(all_codes[begins], kind="stable")
        order = begins[turn]
        self.codes, self.first, self.times = np.unique(all_codes[order], return_index=True, return_counts=True)
        self.item, self.place = item[order], place[order]
        self.length = np.diff(np.append(begins, len(all_codes)))[turn]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(self.codes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def bands(self, chars: np.ndarray) -> list[tuple[int, int]]:
        """(item, first diagonal) of the bands that hold enough of an item's q-grams."""
        if len(chars) < Q or not len(self.codes):
            return []
        codes = qgram_codes(chars)
        at = np.flatnonzero(self.filter[(codes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        found = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[found] == codes[at]
        at, found = at[same], found[same]
        pairs = np.cumsum(self.times[found])
        cuts = np.searchsorted(pairs, np.arange(_PAIRS, pairs[-1] if len(pairs) else 0, _PAIRS))
        parts = [self._hits(*part) for part in zip(np.split(at, cuts), np.split(found, cuts), strict=True)]
        keys, counts = _totals(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
        keys, counts = _totals(np.concatenate([keys, keys - 1]), np.concatenate([counts, counts]))
        items = keys >> 40
        keep = counts >= self.needed[items]
        return [(int(i), int(((k & (1 << 40) - 1) - (1 << 32)) * (self.budgets[i] + 1))) for i, k in zip(items[keep], keys[keep], strict=True)]

    def _hits(self, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item and band, q-grams): how many q-grams each band shares with the text at the places ``at``."""
        times = self.times[found]
        hits = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, last = self.item[hits], np.repeat(at, times) - self.place[hits]
        first, width = last - self.length[hits] + 1, self.budgets[item] + 1
        bands = last // width - first // width + 1
        band = np.repeat(first // width - np.cumsum(bands) + bands, bands) + np.arange(bands.sum())
        item, first, last, width = (np.repeat(v, bands) for v in (item, first, last, width))
        inside = np.minimum(last, (band + 1) * width - 1) - np.maximum(first, band * width) + 1
        return _totals(item << 40 | band + (1 << 32), inside)

    def leaks(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, start, end, edits) of each item's best match in ``text``, if within its budget."""
        chars, places = normalise(text)
        best: dict[int, tuple[int, int, int]] = {}  # edits, end, less the start
        before = (-1, 0, b"")
        for item, diagonal in self.bands(chars):
            passage, budget, a = self.items[item][1], int(self.budgets[item]), max(0, diagonal)
            if len(passage) < SHORTEST_EDITED:
                if not stands_at(passage, chars, diagonal):
                    continue
                edits, start, end = 0, 0, len(passage)
            else:
                region = chars[a : diagonal + 2 * budget + 2 + len(passage)]
                this = (item, a - diagonal, region.tobytes())
                if this == before:  # an equal region further on is no better
                    continue
                before = this
                edits, start, end = align(passage, region, budget, a - diagonal)
            if edits <= budget:
                found = (edits, a + end, -a - start)
                best[item] = min(best.get(item, found), found)
        return [(self.items[i][0], int(places[-start]), int(places[end - 1]) + 1, edits) for i, (edits, end, start) in best.items()]


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each one's counts."""
    keys, which = np.unique(keys, return_inverse=True)
    return keys, np.bincount(which, counts, len(keys)).astype(np.int64)


def stands_at(passage: np.ndarray, chars: np.ndarray, start: int) -> bool:
    """Whether ``passage`` stands in ``chars`` from ``start`` on, between word boundaries."""
    end = start + len(passage)
    return (
        start >= 0 and np.array_equal(chars[start:end], passage)
        and (start == 0 or chars[start - 1] == _SPACE) and (end == len(chars) or chars[end] == _SPACE)
    )


def align(passage: np.ndarray, region: np.ndarray, budget: int, skipped: int = 0) -> tuple[int, int, int]:
    """(edits, start, end): fewest edits that turn ``passage`` into a part of ``region``, and that part.

    Of several such parts it is the one that ends first, and of those the shortest.  The band has
    ``2 * budget + 2`` diagonals; its first ``skipped`` begin before the text does.
    """
    where = region.tobytes().find(passage.tobytes())
    if where >= 0 and where % 4 == 0:
        return 0, where // 4, where // 4 + len(passage)
    width, far = 2 * budget + 2, (budget + 1 + len(passage)) * _EDIT
    padded = np.concatenate([np.zeros(skipped, np.uint32), region, np.zeros(max(0, width + len(passage) - len(region) - skipped), np.uint32)])
    steps = np.arange(width)
    row = np.where(steps >= skipped, width - 1 - steps, far)  # edits times _EDIT, plus less the later the part starts
    for i, char in enumerate(passage):
        replaced = row + (padded[i : i + width] != char) * _EDIT
        row = np.minimum(replaced, np.append(row[1:], far) + _EDIT)
        row = np.minimum.accumulate(row - steps * _EDIT) + steps * _EDIT
        if row.min() >= (budget + 1) * _EDIT:
            return budget + 1, 0, 0
    edits = row // _EDIT
    d = int(edits.argmin())
    return int(edits[d]), width - 1 - int(row[d] % _EDIT) - skipped, min(d + len(passage) - skipped, len(region))


def _blocks(benchmark: DataFrame, edit_share: float) -> Iterator[PassageIndex]:
    """Indexes of the benchmark's items, each of about ``_BLOCK_CHARS`` characters."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / _BLOCK_CHARS))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield PassageIndex([tuple(r) for r in mine], edit_share)


def leaks_in(text: Column, index: Broadcast[PassageIndex]) -> Column:
    """array<struct<item_id, start, end, edits>>: the items of one index that a text holds."""

    @F.arrow_udf(_LEAKS)
    def look(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = (index.value.leaks(t) if t else [] for t in batch.to_pylist())
            yield pa.array([[dict(zip(_FIELDS, leak, strict=True)) for leak in x] for x in found], _ARROW)

    return look(text)


_FIELDS = ("item_id", "start", "end", "edits")
_LEAKS = f"array<struct<{', '.join(f'{f}: long' for f in _FIELDS)}>>"
_ARROW = pa.list_(pa.struct([(f, pa.int64()) for f in _FIELDS]))


def find_leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """(doc_id, item_id, start, end, edits): a row for each benchmark item in each document.

    An item counts as held if at most ``edit_share`` of its characters need an edit.  ``start``
    and ``end`` are places in the text.  Null and empty texts hold nothing.  Items of less
    than 24 letters, digits and spaces are only found unedited and as whole words, those of
    less than 8 not at all.  Repeated rows are searched each, an empty table or benchmark
    gives no rows, and other columns are ignored.  Texts may have any length.
    """
    context, parts = documents.sparkSession.sparkContext, []
    for index in _blocks(benchmark, edit_share):
        parts[-1:] = [cut_lineage(p, "leaks") for p in parts[-1:]]  # tasks hold one block's index at a time
        found = documents.select("doc_id", F.explode(leaks_in(F.col("text"), context.broadcast(index))).alias("leak"))
        parts.append(found.select("doc_id", "leak.*"))
    return reduce(DataFrame.unionByName, parts)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item."""
    context, kept = documents.sparkSession.sparkContext, documents
    for block, index in enumerate(_blocks(benchmark, edit_share)):
        kept = cut_lineage(kept, "clean") if block else kept
        kept = kept.where(F.size(leaks_in(F.col("text"), context.broadcast(index))) == 0)
    return kept
