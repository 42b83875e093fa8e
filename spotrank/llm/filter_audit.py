"""How text filters interact: what each removes alone, after the others, and in every order.

Each document becomes a mask of the filters that it fails.  Counts of equal masks add up, so
any order of filters is worked out from a table of at most 2^filters rows a part, without
reading a text again.

Repeated texts are found in two steps.  A counting Bloom sketch of all texts, counted in every
task and merged by cell, clears the texts that certainly occur once.  Only the others are
shuffled whole, to find the smallest document id of each equal text.
"""

from __future__ import annotations

import json
import re
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrank.llm.rows import row_key
from spotrank.session import cut_lineage

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE = 1 << 20  # bytes of a text that are held as words at a time
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_INNER_BYTES = bytes(range(0x80, 0xC0))  # of characters that take several bytes
_SYMBOLS = b"#$%&*|"

_BUCKET = 1 << 15  # cells of one bitmap
_MOST_BUCKETS = 1 << 15  # 128 MB of bitmaps
_CELLS_PER_TEXT = 8
_PROBES = 3

# A document fails a filter if its condition on text_statistics holds.
WORD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}


def _statistics_of(text: bytes) -> tuple[int, ...]:
    words, seen, begin = 0, set(), 0
    while begin < len(text):
        cut = _SPACE.search(text, begin + _PIECE)
        end = cut.start() if cut else len(text)
        found = text[begin:end].split()
        words, begin = words + len(found), end
        seen.update(found)
    without = [len(text.translate(None, some)) for some in (_CAPITALS, _INNER_BYTES, _SYMBOLS)]
    return words, len(seen), len(text) - without[0], without[1], len(text) - without[2]


def text_statistics(text: Column) -> Column:
    """Words (runs without ASCII white space), distinct words, capitals, characters and symbols."""
    names = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]

    def count(texts: pa.Array) -> pa.Array:
        found = [_statistics_of(t.as_py()) for t in texts.cast(pa.binary())]
        columns = zip(*found) if found else [[] for _ in names]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return F.arrow_udf(count, f"struct<{', '.join(f'{name}: long' for name in names)}>")(text)


def _cells(text_hash: Column, buckets: int) -> tuple[Column, Column]:
    """A text's bucket of the sketch and its cells there."""
    spread = F.xxhash64(F.lit("cells"), text_hash)
    cells = F.array(*[F.shiftrightunsigned(spread, 16 * i).bitwiseAND(_BUCKET - 1).cast("int") for i in range(_PROBES)])
    return F.pmod(F.xxhash64(F.lit("bucket"), text_hash), F.lit(buckets)).cast("int"), F.array_distinct(cells)


def _crowded_cells(hashes: DataFrame, buckets: int) -> DataFrame:
    """(_bucket, _crowded): a bitmap of each bucket's cells that more than one document counts in."""
    bucket, cells = _cells(F.col("_t"), buckets)
    counts = hashes.select(bucket.alias("_bucket"), F.explode(cells).alias("cell")).groupBy("_bucket", "cell").count()
    return counts.where("count > 1").groupBy("_bucket").agg(F.bitmap_construct_agg("cell").alias("_crowded"))


def _maybe_repeated(rows: DataFrame, sketch: DataFrame, buckets: int) -> DataFrame:
    """The rows whose text may occur again: all its cells are crowded."""
    bucket, cells = _cells(F.col("_t"), buckets)

    def crowded(cell: Column) -> Column:
        byte = F.substring("_crowded", F.shiftright(cell, 3) + 1, F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), cell.bitwiseAND(7)) == 1

    known = rows.withColumn("_bucket", bucket).join(F.broadcast(sketch), "_bucket")  # at most 128 MB
    return known.where(F.forall(cells, crowded)).drop("_bucket", "_crowded")


def later_copies(documents: DataFrame, hashes: DataFrame) -> DataFrame:
    """(_d, _t) of the documents whose whole text a smaller doc_id has too, each once.

    ``hashes`` holds (_d, _t) of all documents.  The sketch takes a byte for each document, up
    to 128 MB; beyond 130 million documents it clears fewer texts and more of them are shuffled,
    with the same result.
    """
    buckets = min(_MOST_BUCKETS, 1 + hashes.count() * _CELLS_PER_TEXT // _BUCKET)
    sketch = cut_lineage(_crowded_cells(hashes, buckets), "text_sketch")
    texts = documents.select(*row_key(), F.coalesce("text", F.lit("")).alias("_text"))
    first = _maybe_repeated(texts, sketch, buckets).groupBy("_text").agg(F.min("_d").alias("_d"), F.first("_t").alias("_t"))
    maybe = _maybe_repeated(hashes, sketch, buckets).distinct()
    return maybe.join(first.select("_d", "_t"), ["_d", "_t"], "left_anti")


def mask_counts(documents: DataFrame, labels: DataFrame, filters: dict[str, str]) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each language by the set of filters they fail.

    Bit i of ``mask`` stands for the i-th of ``filters`` (conditions on ``text_statistics``), the
    next one for texts that a smaller doc_id has.  ``good`` and ``toxic`` count the documents that
    ``labels`` marks so.
    """
    failed = [F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(filters.values())]
    texts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), *row_key(), F.coalesce("text", F.lit("")).alias("text"))
    flags = cut_lineage(
        texts.select("doc_id", "part", "_d", "_t", text_statistics(F.col("text")).alias("s"))
        .select("doc_id", "part", "_d", "_t", "s.*").select("doc_id", "part", "_d", "_t", sum(failed, F.lit(0)).alias("mask")),
        "filter_flags",
    )
    copies = later_copies(documents, flags.select("_d", "_t")).withColumn("copy", F.lit(1 << len(filters)))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = flags.join(copies, ["_d", "_t"], "left").join(marks, "doc_id", "left")
    return marked.groupBy("part", (F.col("mask") + F.coalesce("copy", F.lit(0))).alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def in_every_order(counts: DataFrame, names: str) -> DataFrame:
    """For every part, order of the filters ``names`` and step: what that step's filter does there.

    kept, removed: documents left and taken out by this step.  redundant: fail the filter but were
    gone before.  unique_fails: fail no other filter.  good_lost, toxic_lost: labelled documents
    among the removed.  shapley: documents that the filter removes, summed over all orders.
    """
    steps = [
        {"filter_order": "".join(names[j] for j in order), "step": step + 1, "before": sum(1 << j for j in order[:step]), "bit": 1 << i}
        for order in permutations(range(len(names))) for step, i in enumerate(order)
    ]
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, before: int, bit: int>>")
    rows = counts.withColumn("_step", F.explode(every_step)).select("*", "_step.*")
    fails, gone = F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    share = F.lit(factorial(len(names))) * F.col("n") / F.bit_count("mask")  # a document's filters are first equally often

    def total(value: Column | str, where: Column) -> Column:
        return F.sum(F.when(where, value if isinstance(value, Column) else F.col(value)).otherwise(0)).cast("long")

    return rows.groupBy("part", "filter_order", "step").agg(
        total("n", ~fails & ~gone).alias("kept"),
        total("n", fails & ~gone).alias("removed"),
        total("n", fails & gone).alias("redundant"),
        total("n", F.col("mask") == F.col("bit")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"),
        total(share, fails).alias("shapley"),
    )


def audit(documents: DataFrame, labels: DataFrame, filters: dict[str, str] = WORD_FILTERS, repeats: str = "E") -> DataFrame:
    """Every order of the filters over whole texts, for each language; see ``in_every_order``.

    Null texts count as empty, null languages as "".  A null doc_id counts as the smallest.  Rows
    that repeat both id and text are no copies of each other, and each counts.  Several labels of
    a document count once.  No documents give no rows; other columns are ignored.
    """
    return in_every_order(mask_counts(documents, labels, filters), "".join([*filters, repeats]))
