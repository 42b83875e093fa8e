"""Small helpers shared by the corpus operators: row identity, bounded samples, running totals."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrank.session import cut_lineage

NO_ID = -(2**63)


def row_key() -> list[Column]:
    """(_d, _t): a document's id and the hash of its text, never null.

    Rows that repeat both are one document to every operator that uses this key.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_d"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("_t"),
    ]


def in_training_fold(doc_id: Column | str = "doc_id") -> Column:
    """True for the four fifths of the documents that models may learn from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0, F.lit(True))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``rows`` (all, if it has fewer), picked by a hash of ``key``.

    The pick depends on the key alone, so a recomputed task picks the same rows.
    """
    total = rows.count()
    if total <= size:
        return rows
    steps = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(steps)) < int(steps * size / total))


def numbered(rows: DataFrame, order: Sequence[Column], index_col: str) -> DataFrame:
    """Add ``index_col``: each row's 0-based place when all rows are sorted by ``order``.

    The sort is a range partitioning and the places come from one running total over
    the partitions' sizes, so no task holds more than its own range of rows.
    """
    ordered = cut_lineage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_rid", F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftright("_rid", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", running_total("_n", "_part").alias("_start"))
    within = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")  # one row for each partition
        .withColumn(index_col, F.col("_start") + within)
        .drop("_rid", "_part", "_start")
    )


def running_total(value: str, order: str) -> Column:
    """Sum of ``value`` over the rows before this one; for tables of one row a partition."""
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(before), F.lit(0)).cast("long")


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time: Python objects take many times a batch's own memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def grouped(texts: Sequence[str], size: int = 1 << 20) -> Iterator[Sequence[str]]:
    """Runs of texts of about ``size`` characters together, or single longer ones."""
    begin = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield texts[begin:i]
            begin, held = i, 0
        held += len(text)
    yield texts[begin:]
