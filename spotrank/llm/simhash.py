"""Near-duplicate detection by SimHash.

Fingerprints that differ in few bits are found without comparing all of them.  Of seven
segments of a fingerprint, at least three are equal wherever at most four bits differ, so
only fingerprints that share three segments can meet.  Pigeonring filtering then prunes
them: going round the ring of segments, there must be a place from which every chain of
consecutive segments keeps its differences within its share of the allowed bits.  What
passes is compared in full.

Many distinct fingerprints of one crowd of near copies share the same segments.  Such
crowds are linked through the fingerprints that lie between them instead of pair by pair.

All joins are merge joins.  Their tables grow with the documents, but compress so well that
Spark would take them for small ones and broadcast them through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spotrank.llm.components import components
from spotrank.session import cut_lineage

SEED = 42
_EQUAL = 3  # segments that two linked fingerprints have in common at least
CROWD = 64  # fingerprints that share three segments and are still compared in pairs


def _fingerprint(text: str, shingle: int) -> int:
    """The majority of each bit over the hashes of all word shingles, as a signed number."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()  # A-Z and ASCII white space only
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in joined), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        tallies = np.bincount((block + _OFFSETS).ravel(), minlength=2048).reshape(8, 256)
        counts += (tallies @ _BITS).ravel()
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


_OFFSETS = np.arange(8, dtype=np.int64) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text's word shingles: 64 bits as a long; 0 for a text without words."""

    @pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_fingerprint(t or "", shingle) for t in batch], dtype="int64")

    return simhash(text)


def _segments(parts: int) -> list[tuple[int, int]]:
    """(first bit, bits) of each of ``parts`` nearly equal segments of 64 bits."""
    edges = [64 * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(value: Column, segment: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(value, segment[0]).bitwiseAND(F.lit((1 << segment[1]) - 1))


def _within_ring(difference: Column, segments: list[tuple[int, int]], distance: int) -> Column:
    """Whether some start on the ring keeps every chain of segments within its share of ``distance``."""
    counts = [F.bit_count(_bits(difference, s)) for s in segments]
    n = len(counts)

    def chain(start: int) -> Column:
        sums = [reduce(Column.__add__, (counts[(start + i) % n] for i in range(length))) for length in range(1, n + 1)]
        return reduce(Column.__and__, (s * n <= distance * (i + 1) for i, s in enumerate(sums)))

    return reduce(Column.__or__, (chain(i) for i in range(n)))


def links(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """(a, b): links that join all of ``fp``'s values that differ in at most ``distance`` bits,
    directly or through each other.  ``distance`` must be even."""
    if distance % 2:
        raise ValueError("distance must be even")
    segments = _segments(distance + _EQUAL)
    chosen = list(combinations(range(len(segments)), _EQUAL))
    keys = F.array(*(
        F.xxhash64(F.lit(i), *(_bits(F.col("fp"), segments[s]) for s in group)) for i, group in enumerate(chosen)
    ))
    keyed = cut_lineage(fingerprints.select("fp").distinct().select("fp", F.explode(keys).alias("key")), "segments")
    shared = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.expr("bit_or(fp)").alias("ones"), F.expr("bit_and(fp)").alias("common")
    ).where("n > 1")
    members = cut_lineage(keyed.join(shared.hint("merge"), "key"), "shared")

    few = members.where(F.col("n") <= CROWD).select("key", "fp")
    a, b = few.select("key", F.col("fp").alias("a")), few.select("key", F.col("fp").alias("b"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (
        a.join(b.hint("merge"), "key").where(F.col("a") > F.col("b"))
        .where(_within_ring(difference, segments, distance)).where(F.bit_count(difference) <= distance)
        .select("a", "b")
    )

    # Two fingerprints of a crowd that differ in d bits meet in one that differs from either
    # in at most half of d.  Only bits that vary within the crowd can differ.
    crowd = members.where(F.col("n") > CROWD).groupBy("fp").agg(F.expr("bit_or(ones & ~common)").alias("mask"))
    single = F.array(*(F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)))
    bits, near = F.filter(single, lambda bit: bit.bitwiseAND(F.col("mask")) != 0), F.array("fp")
    around = crowd.select("fp", bits.alias("bits"), near.alias("near"))
    for _ in range(distance // 2):
        flip = F.flatten(F.transform("near", lambda x: F.transform("bits", lambda bit: x.bitwiseXOR(bit))))
        around = around.withColumn("near", F.array_distinct(F.concat("near", flip)))
    between = around.select("fp", F.explode("near").alias("mid"))
    meeting = between.groupBy("mid").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = between.select("fp", "mid").join(meeting.select("mid", "b").hint("merge"), "mid").where(F.col("fp") != F.col("b"))
    return pairs.unionByName(crowded.select(F.col("fp").alias("a"), "b")).distinct()


def _groups(hashed: DataFrame, distance: int) -> DataFrame:
    """(fp, component): for each fingerprint, one that stands for all it is linked with."""
    distinct = hashed.select("fp").distinct()
    linked = components(links(distinct, distance)).withColumnRenamed("node", "fp")
    return distinct.join(linked.hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    Rows belong together if their fingerprints differ in at most ``distance`` bits, directly
    or through others; ``component_id`` is the smallest doc_id among them (null if none has
    one).  Texts without a word, null ones too, have fingerprint 0 and are linked like any
    other.  Other columns are ignored.
    """
    hashed = cut_lineage(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    smallest = hashed.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = cut_lineage(_groups(hashed, distance).join(smallest.hint("merge"), "fp"), "groups")
    ids = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(ids.hint("merge"), "component").select("fp", "component_id")
    return hashed.join(named.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that of the smallest doc_id."""
    rows = cut_lineage(
        documents.select(F.struct("*").alias("row"), fingerprint(F.col("text"), shingle).alias("fp"))
        .withColumn("at", F.monotonically_increasing_id()),
        "fingerprints",
    )
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("at"))
    firsts = rows.groupBy("fp").agg(F.min(order).alias("first"))
    kept = _groups(rows, distance).join(firsts.hint("merge"), "fp").groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(kept.select(F.col("first.at").alias("at")).hint("merge"), "at").select("row.*")
