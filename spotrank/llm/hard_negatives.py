"""Hard negatives: vectors of another label that score close below an anchor's positives.

Vectors are stored in blocks along a Hilbert curve, each with the least and greatest value of
every dimension.  Interval arithmetic on those bounds says between which scores a block's
vectors lie for an anchor, and thus which blocks its search must read.  Results are exact: a
block is only left out if no vector in it can count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrank.session import cut_lineage

BLOCK = 1024  # vectors
_WANTS = 20_000  # searches that are broadcast together, about 10 MB at 64 dimensions
_SLICE = 2_000  # searches that are scored together
_CURVE = (8, 7)  # dimensions and bits of each that place a vector on the curve

_BLOCKS = (
    "block long, low array<double>, high array<double>, least_label int, greatest_label int, "
    "vec_id array<long>, label array<int>, vectors array<double>"
)
_FOUND = "want long, vec_id long, score long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of unsigned coordinates (Skilling, 2004)."""
    x = points.T.astype(np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            upper = (x[i] & q) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(upper, q - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for coordinate in x:
            keys = keys << 1 | (coordinate >> b & 1)
    return keys


def _matrix(lists: pa.Array) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 0)


def _curve_key(vectors: DataFrame, dimensions: int) -> Column:
    """Place on the curve through the dimensions in which the vectors spread most."""
    each = [F.element_at("v", i + 1) for i in range(dimensions)]
    stats = vectors.select(F.array(*map(F.avg, each)).alias("mean"), F.array(*map(F.stddev_pop, each)).alias("spread")).first()
    mean, spread = np.array(stats.mean, float), np.array(stats.spread, float)
    widest = np.argsort(-spread, kind="stable")[: _CURVE[0]]
    top = (1 << _CURVE[1]) - 1

    @F.arrow_udf("long")
    def key(v: pa.Array) -> pa.Array:
        scaled = (_matrix(v)[:, widest] - mean[widest]) / np.maximum(spread[widest], 1e-9) if len(v) else np.zeros((0, 1))
        return pa.array(hilbert_keys(np.clip((scaled + 2) / 4 * top, 0, top).astype(np.int64), _CURVE[1]))

    return key("v")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the order of the curve -> blocks with their bounds."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            v, labels = _matrix(rows["v"]), rows["label"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([rows["vec_id"][0].as_py()], pa.int64()),  # ids are unique by now
                "low": [v.min(0)], "high": [v.max(0)],
                "least_label": pa.array([labels.min()], pa.int32()), "greatest_label": pa.array([labels.max()], pa.int32()),
                "vec_id": [rows["vec_id"].to_numpy()], "label": pa.array([labels], pa.list_(pa.int32())), "vectors": [v.ravel()],
            })


def build_blocks(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """Blocks of up to 1,024 vectors, near each other on the curve, with each dimension's bounds."""
    x = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size(vector) > 0)).select(
        F.col("vec_id").cast("long"),
        F.struct(F.col("label").cast("int").alias("label"), F.transform(x, lambda x: F.floor(x * scale).cast("double")).alias("v")).alias("r"),
    ).groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.*")
    dimensions = rows.agg(F.max(F.size("v"))).first()[0] or 1
    padded = F.slice(F.concat("v", F.array_repeat(F.lit(0.0), dimensions)), 1, dimensions)
    rows = cut_lineage(rows.withColumn("v", padded), "vectors")
    placed = rows.withColumn("key", _curve_key(rows, dimensions))
    along = placed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key")
    return cut_lineage(along.mapInArrow(_pack, _BLOCKS), "vector_blocks")


def _block_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, ids, labels, vectors) of each block, its rows by id."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i] for name in batch.schema.names}
            ids, labels, flat = (row[c].values.to_numpy(zero_copy_only=False) for c in ("vec_id", "label", "vectors"))
            yield row, ids, labels, flat.reshape(len(ids), -1)


class Wants:
    """Searches of one label or all others for the best scores between two limits.

    Keeps the ``take`` best vectors of each search so far: higher scores first, then smaller ids.
    """

    def __init__(self, table: pa.Table, take: int):
        self.want, self.anchor, self.label, self.least, self.most = (
            table[c].to_numpy() for c in ("want", "anchor_id", "label", "least", "most")
        )
        self.same, self.vectors = table["same_label"].to_numpy(), _matrix(table["v"].combine_chunks())
        self.take, self.floor = take, self.least.copy()
        self.found = np.zeros((3, 0), np.int64)  # search, vector, score

    def reach(self, low: np.ndarray, high: np.ndarray, least_label: int, greatest_label: int) -> np.ndarray:
        """Which searches a vector within the bounds may answer."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        labels = np.where(
            self.same, (least_label <= self.label) & (self.label <= greatest_label),
            (least_label != greatest_label) | (self.label != least_label),
        )
        return labels & (up @ high + down @ low >= self.floor) & (up @ low + down @ high <= self.most)

    def search(self, wanted: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take a block's vectors into account for the searches ``wanted``."""
        for at in range(0, len(wanted), _SLICE):
            some = wanted[at : at + _SLICE]
            scores = self.vectors[some] @ vectors.T
            fits = (scores >= self.floor[some, None]) & (scores <= self.most[some, None])
            fits &= (labels == self.label[some, None]) == self.same[some, None]
            fits &= ids != self.anchor[some, None]
            search, vector = np.nonzero(fits)
            if len(search):
                self._merge(some, np.array([some[search], ids[vector], scores[search, vector].astype(np.int64)]))

    def _merge(self, some: np.ndarray, new: np.ndarray) -> None:
        old = np.isin(self.found[0], some)
        rows = np.concatenate([self.found[:, old], new], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        last = rows[:, place == self.take - 1]
        self.floor[last[0]] = last[2]
        self.found = np.concatenate([self.found[:, ~old], rows[:, place < self.take]], axis=1)


def _best(blocks: DataFrame, wants: DataFrame, take: int) -> DataFrame:
    """(want, vec_id, score, rank): the ``take`` best vectors of every search."""
    groups = 1 + wants.count() // _WANTS
    found = None
    for group in range(groups):
        table = wants.where(F.pmod(F.xxhash64("want"), F.lit(groups)) == group).toArrow()
        sent = blocks.sparkSession.sparkContext.broadcast(table)
        part = _search(blocks, sent, take)
        if groups > 1:
            part = cut_lineage(part, "nearest")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("want").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def _search(blocks: DataFrame, sent, take: int) -> DataFrame:
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wants = Wants(sent.value, take)
        for batch in batches:
            for row in batch.to_pylist():
                wanted = wants.reach(np.array(row["low"]), np.array(row["high"]), row["least_label"], row["greatest_label"])
                if wanted.any():
                    yield pa.RecordBatch.from_pydict({"block": [row["block"]], "wanted": [np.packbits(wanted).tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wants = Wants(sent.value, take)
        for row, ids, labels, vectors in _block_parts(batches):
            wanted = np.unpackbits(np.frombuffer(row["wanted"].as_py(), np.uint8), count=len(wants.want))
            wants.search(np.flatnonzero(wanted), ids, labels, vectors)
        search, vec_id, score = wants.found
        yield pa.RecordBatch.from_pydict({"want": wants.want[search], "vec_id": vec_id, "score": score})

    bounds = blocks.select("block", "low", "high", "least_label", "greatest_label")
    chosen = bounds.mapInArrow(choose, "block long, wanted binary")
    return blocks.select("block", "vec_id", "label", "vectors").join(chosen, "block").mapInArrow(search, _FOUND)


def _anchors(blocks: DataFrame, every: int, positives: int) -> DataFrame:
    """Every anchor with its vector and a score that its last positive reaches at least."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, labels, vectors in _block_parts(batches):
            own = np.flatnonzero(ids % every == 0)
            scores = vectors[own] @ vectors.T
            scores[(labels != labels[own, None]) | (ids == ids[own, None])] = -np.inf
            scores.sort(axis=1)
            known = scores[:, -positives] if scores.shape[1] >= positives else np.full(len(own), -np.inf)
            yield pa.RecordBatch.from_pydict({
                "anchor_id": ids[own], "label": pa.array(labels[own], pa.int32()), "least": known,
                "v": pa.array(list(vectors[own]), pa.list_(pa.float64())),
            })

    found = blocks.select("vec_id", "label", "vectors").mapInArrow(pick, "anchor_id long, label int, least double, v array<double>")
    return cut_lineage(found.withColumn("want", F.col("anchor_id")), "anchors")


def mine(
    vectors: DataFrame, vector: str = "vector", *, every: int = 50, positives: int = 5, negatives: int = 3,
    window: tuple[int, int] = (50, 95), scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows whose vec_id ``every`` divides; a score is the inner product of the
    vectors' components, each multiplied by ``scale`` and rounded down.  An anchor's positives are
    its best rows of the same label; a positive's negatives are the best rows of other labels that
    score between the two percentages ``window`` of it.  Equal scores go by vec_id.

    Rows without id or label, and vectors that are null, empty or hold a null or infinite component,
    take no part.  Of rows that share an id, the one with the smallest label and vector counts.
    Shorter vectors end in zeros.  Other columns are ignored.
    """
    blocks = build_blocks(vectors, vector, scale)
    anchors = _anchors(blocks, every, positives)
    same = anchors.withColumns({"same_label": F.lit(True), "most": F.lit(float("inf"))})
    best = _best(blocks, same, positives).select(
        F.col("want").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    low, high = (F.col("positive_score") * percent / 100 for percent in window)
    pairs = best.join(anchors.select("anchor_id", "label", "v"), "anchor_id").select(
        "*", F.ceil(low).cast("double").alias("least"), F.floor(high).cast("double").alias("most"),
        F.lit(False).alias("same_label"), F.monotonically_increasing_id().alias("want"),
    )
    pairs = cut_lineage(pairs.where("least <= most"), "positives")
    found = _best(blocks, pairs.drop("positive_id", "positive_score"), negatives)
    return pairs.select("want", "anchor_id", "positive_id", "positive_score").join(found, "want").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
