"""Sharding of documents that keeps linked ones together and the shards even.

Balanced label propagation: documents start in shards by hash.  In each round, linked
documents vote for the shard where most of them are, among those with room for all of them,
and move there together as far as its quota allows; where none of theirs has room, they go to
another that has.  At the end every shard is brought to its exact number of documents: what
exceeds it moves to free places, documents without links first, so that few links are cut.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrank.llm.rows import numbered
from spotrank.session import cut_lineage

_PARTS = 1000  # of the links that ask for a shard; it takes as many parts as it has room for


def _pick(values: list[int], at: str) -> Column:
    """The number of a shard, from a list that has one for each."""
    return F.array(*(F.lit(v).cast("long") for v in values))[F.col(at)]


def _place_large(members: DataFrame, quotas: list[int]) -> dict[int, int]:
    """A shard for each link that fills an eighth of a shard or more, largest first; ``quotas`` shrink.

    There are at most eight such links for each shard.
    """
    sizes = members.groupBy("link").agg(F.sum("n").alias("n"))
    large = sizes.where(F.col("n") * 8 >= max(8, *quotas)).orderBy(F.desc("n"), "link").collect()
    places = {}
    for link in large:
        places[link["link"]] = shard = max(range(len(quotas)), key=quotas.__getitem__)
        quotas[shard] -= link["n"]
    return places


def _taken(asked: list, room: list[int]) -> list[int]:
    """By shard, how many of the parts that ask for it fit, from the first on; ``room`` shrinks."""
    taken = [_PARTS] * len(room)
    for r in sorted(asked, key=lambda r: r["part"]):
        if r["part"] < taken[r["to"]]:
            if r["n"] > room[r["to"]]:
                taken[r["to"]] = r["part"]
            else:
                room[r["to"]] -= r["n"]
    return taken


def propagate_labels(members: DataFrame, quotas: list[int]) -> DataFrame:
    """(link, start, shard): where the members of ``link`` that started in ``start`` go.

    ``members`` has those of more than one, as (link, start, n).  Members of one link that are
    in one shard move as one row, so a link that many documents share costs no more than
    a rare one.  A link that fits into no shard whole is left out.
    """
    room, shards = list(quotas), len(quotas)
    members = cut_lineage(members, "labels")
    large = members.sparkSession.createDataFrame(list(_place_large(members, room).items()), "link long, shard int")
    vote = F.struct("n", F.xxhash64("link", "start").alias("tie"), "start")
    waiting = members.join(F.broadcast(large), "link", "left_anti").groupBy("link").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(vote), asc=False)["start"].alias("starts")
    )
    placed, full, turn, moved = large, set(), 0, True
    while True:
        open_room = F.array(*(F.lit(0 if s in full else max(0, r)).cast("long") for s, r in enumerate(room)))
        own = F.filter("starts", lambda s: F.get(open_room, s) >= F.col("n"))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.get(open_room, s) >= F.col("n"))
        any_other = F.get(others, F.pmod(F.xxhash64(F.lit(turn), "link"), F.greatest(F.size(others), F.lit(1))).cast("int"))
        part = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(_PARTS)).cast("int")
        wanted = cut_lineage(waiting.withColumn("to", F.coalesce(F.get(own, F.lit(0)), any_other)).withColumn("part", part), "votes")
        asked = wanted.where("to is not null").groupBy("to", "part").agg(F.sum("n").alias("n")).collect()  # at most 1,000 for each shard
        if asked:
            taken = _taken(asked, room)
            refused = {s for s, t in enumerate(taken) if t < _PARTS}
            moved = moved or any(r["part"] < taken[r["to"]] for r in asked)
            fits = F.coalesce(F.col("part") < _pick(taken, "to"), F.lit(False))
            placed = placed.unionByName(wanted.where(fits).select("link", F.col("to").alias("shard")))
            waiting = wanted.where(~fits).select("link", "n", "starts")
            full |= refused
            if not full:
                break
        elif full and moved:  # what is left may fit into the last places
            full, moved = set(), False
        else:
            break
        turn += 1
    return members.join(placed, "link").select("link", "start", "shard")


def balance(documents: DataFrame, link: Column, shards: int = 16, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, *carry, shard, slot): every row in a shard, whose sizes differ by one at most.

    Rows with equal ``link`` are kept together where sizes allow; a null link links nothing.
    A link of more rows than a shard takes is dealt over as many shards as it needs.  ``slot``
    numbers a shard's rows from 0.  Repeated rows are placed each; an empty table stays empty.
    """
    rows = cut_lineage(documents.select("doc_id", F.struct(*carry or ["doc_id"]).alias("carried"), link.alias("link")), "links")
    total = rows.count()
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    groups = rows.groupBy("link").agg(F.count(F.lit(1)).alias("size")).where("link is not null and size > 1")
    parts = F.ceil(F.col("size") / max(1, sizes[-1]))
    rows = rows.join(groups, "link", "left").withColumn("size", F.coalesce("size", F.lit(1)))
    rows = rows.withColumn("link", F.xxhash64("link", F.pmod(F.xxhash64("doc_id"), parts)))
    rows = cut_lineage(rows.withColumn("start", F.pmod(F.xxhash64("doc_id", "link"), F.lit(shards)).cast("int")), "links")

    linked = rows.where("size > 1").groupBy("link", "start").agg(F.count(F.lit(1)).alias("n"))
    placed = rows.join(propagate_labels(linked, sizes), ["link", "start"], "left")
    loose = F.when(F.col("size") == 1, 2).when(F.col("shard").isNull(), 1).otherwise(0)
    placed = placed.select("doc_id", "carried", "link", loose.alias("loose"), F.coalesce("shard", "start").alias("shard"))
    placed = numbered(placed, [F.col(c) for c in ("shard", "loose", "link", "doc_id")], "place")

    found = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    counts = [found.get(s, 0) for s in range(shards)]
    begin = list(accumulate(counts, initial=0))
    spare = list(accumulate((max(0, c - z) for c, z in zip(counts, sizes, strict=True)), initial=0))
    free = list(accumulate((max(0, z - c) for c, z in zip(counts, sizes, strict=True)), initial=0))
    within = F.col("place") - _pick(begin[:-1], "shard")
    turn = _pick(spare[:-1], "shard") + within - _pick(sizes, "shard")  # place among all that exceed a size
    to = F.size(F.filter(F.array(*(F.lit(f).cast("long") for f in free[1:])), lambda f: f <= turn))
    stays = within < _pick(sizes, "shard")
    return placed.withColumn("to", F.when(stays, F.col("shard")).otherwise(to)).select(
        "doc_id", *(F.col("carried")[c].alias(c) for c in carry), F.col("to").alias("shard"),
        F.when(stays, within).otherwise(_pick(counts, "to") + turn - _pick(free[:-1], "to")).alias("slot"),
    )
