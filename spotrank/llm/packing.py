"""Packing documents into training sequences of one length: concatenate, then cut.

The first pass encodes every document once, writes the ids with each document's start
within its partition, and totals the partitions.  Running sums of those totals give every
document its place in one endless row of tokens; the second pass cuts that row into
windows and records where each document's pieces lie.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrank.llm.encoding import load_encoder
from spotrank.llm.rows import running_total, small_batches
from spotrank.session import cut_lineage

def encode_documents(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, part, start, n, ids): each document's ids and ``end_id``, as little-endian
    32-bit numbers, and its first id's place among those of partition ``part``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = load_encoder(tokenizer_file)
        part, start = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches):
            ids = [np.array([*ids_of(t or ""), end_id], "<u4").tobytes() for t in batch["text"].to_pylist()]
            n = [len(x) // 4 for x in ids]
            starts = list(accumulate(n, initial=start))
            start = starts.pop()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([part] * len(n), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(n, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "part", "start", "n", "ids"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, part int, start long, n long, ids binary"
    )


def pack(documents: DataFrame, tokenizer_file: str | None = None, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens:
    (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    A document is its text's ids and then ``end_id``; a null text counts as empty.  ``ids``
    holds the piece's ids as little-endian 32-bit numbers, ``start`` how many of its
    document's ids come before it, ``offset`` its place in the sequence.  Only the last
    sequence can be short.  Repeated rows are packed each, an empty table gives no pieces,
    and other columns are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = cut_lineage(encode_documents(documents, tokenizer_file, end_id), "encoded")
    totals = encoded.groupBy("part").agg(F.sum("n").alias("total"))
    bases = F.broadcast(totals.select("part", running_total("total", "part").alias("base")))  # a row for each partition

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, at, n, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "at", "n", "ids")), strict=True):
                done = 0
                while done < n:
                    sequence, offset = divmod(at + done, length)
                    size = min(length - offset, n - done)
                    rows.append((doc_id, done, size, ids[4 * done : 4 * (done + size)], n, sequence, offset))
                    done += size
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names
                )

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return encoded.join(bases, "part").select("doc_id", (F.col("base") + F.col("start")).alias("at"), "n", "ids").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
