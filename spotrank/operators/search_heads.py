"""Best matches of searches from the heads of posting lists, with an early stop.

A posting list has the businesses of one location that hold one token, best first in the order
asked for.  A search reads only the first ``HEAD`` entries of its tokens' lists.  Whatever
stands later in all of them comes after their last entries taken together, so a full page of
matches before that frontier is final, and so are the matches once one list is read to its end.
The few searches left over, whose tokens are frequent each but rare together, are matched in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrank.functions.text import tokens
from spotrank.operators.search import PAGE_SIZE, QUERY, match_queries, rank_matches
from spotrank.session import cut_lineage

HEAD = 200  # entries; at least a page
LIST = ["location_norm", "token"]


def _standing(key: str) -> Column:
    """A business's place in the order of a sort key apart from relevance; smaller is better."""
    stars = F.col("rating") if key == "rating" else F.lit(0.0)
    return F.struct(
        stars.isNull().alias("unrated"), (-F.coalesce(stars, F.lit(0.0))).alias("stars"), (-F.col("review_count")).alias("reviews"),
        "business_id", "review_count", "rating",
    )


def _place(key: str, relevance: Column, standing: Column) -> Column:
    """A match's place in the order of a sort key; smaller is better."""
    against = -relevance if key == "best_match" else F.lit(0)
    return F.struct(against.cast("long").alias("relevance"), standing.alias("standing"))


def token_relevance(token_index: DataFrame) -> DataFrame:
    """(business_id, token, relevance): 2 for a token of the name, 1 for one of the categories."""
    return token_index.groupBy("business_id", "token").agg(F.sum(F.when(F.col("field") == "name", 2).otherwise(1)).alias("relevance"))


def posting_heads(asked: DataFrame, token_index: DataFrame, location_keys: DataFrame, stats: DataFrame, key: str, head: int) -> DataFrame:
    """(location_norm, token, entries): the first ``head`` places of each asked-for list.

    The token '' stands for all businesses of a location.  Tasks cut the lists before they
    shuffle them, so a long list costs no task more than its share.
    """
    located = location_keys.withColumnRenamed("location_key", "location_norm").join(stats, "business_id", "left")
    located = located.withColumn("review_count", F.coalesce("review_count", F.lit(0)).cast("long"))
    by_token = located.join(token_relevance(token_index), "business_id")
    everything = located.withColumns({"token": F.lit(""), "relevance": F.lit(0).cast("long")})
    entries = by_token.unionByName(everything).join(asked, LIST, "left_semi").select(
        *LIST, _place(key, F.col("relevance"), _standing(key)).alias("entry")
    )
    turn = F.row_number().over(Window.partitionBy(*LIST).orderBy("entry"))
    first = entries.withColumn("turn", turn).where(F.col("turn") <= head)
    return first.groupBy(*LIST).agg(F.array_sort(F.collect_list("entry")).alias("entries"))


def _pages_from_heads(queries: DataFrame, token_index: DataFrame, location_keys: DataFrame, stats: DataFrame, key: str, head: int) -> DataFrame:
    """QUERY + (best, final): up to a page of matches found in the heads, and whether they are the best of all."""
    asked = queries.select(*QUERY).where(F.col("location_norm") != "").distinct().withColumn("tokens", tokens("term_q"))
    either = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))
    wanted = asked.withColumn("token", F.explode(either))
    lists = posting_heads(wanted.select(*LIST).distinct(), token_index, location_keys, stats, key, head)
    last = F.element_at("entries", -1)
    read = wanted.join(lists, LIST).groupBy(*QUERY, "tokens").agg(
        F.count(F.lit(1)).alias("lists"),
        (F.min(F.size("entries")) < head).alias("ended"),
        F.struct(F.sum(last["relevance"]).alias("relevance"), F.max(last["standing"]).alias("standing")).alias("frontier"),
        F.flatten(F.collect_list(F.col("entries.standing"))).alias("met"),
    )
    met = F.when(F.col("lists") == 1, F.slice("met", 1, PAGE_SIZE)).otherwise(F.array_distinct("met"))
    candidates = read.where(F.col("lists") == F.greatest(F.size("tokens"), F.lit(1))).withColumn("standing", F.explode(met))
    known = token_relevance(token_index).groupBy("business_id").agg(
        F.map_from_entries(F.collect_list(F.struct("token", "relevance"))).alias("known")
    )
    held = F.transform("tokens", lambda t: F.try_element_at("known", t))
    scored = candidates.withColumn("business_id", F.col("standing.business_id")).join(known, "business_id", "left").withColumn("held", held)
    relevance = F.aggregate("held", F.lit(0).cast("long"), lambda total, r: total + r)
    match = F.struct(_place(key, relevance, F.col("standing")).alias("place"), relevance.cast("int").alias("relevance"))
    pages = scored.groupBy(*QUERY, "ended", "frontier").agg(
        F.slice(F.array_sort(F.collect_list(F.when(F.forall("held", lambda r: r.isNotNull()), match))), 1, PAGE_SIZE).alias("best")
    )
    full = F.get("best", F.lit(PAGE_SIZE - 1))["place"] <= F.col("frontier")
    return pages.select(*QUERY, "best", (F.col("ended") | F.coalesce(full, F.lit(False))).alias("final"))


def best_matches(
    queries: DataFrame, token_index: DataFrame, location_keys: DataFrame, stats: DataFrame, key: str, head: int = HEAD
) -> DataFrame:
    """QUERY + (rank, business_id, relevance, review_count, rating): each distinct query's best page.

    The same rows as ``rank_matches`` gives for all matches of ``match_queries``.
    """
    stats = cut_lineage(stats, "review_stats")  # the reviews are read once, whether or not searches are left over
    pages = cut_lineage(_pages_from_heads(queries, token_index, location_keys, stats, key, head), "pages_from_heads")
    early = pages.where("final").select(*QUERY, F.posexplode("best").alias("before", "match")).select(
        *QUERY, (F.col("before") + 1).alias("rank"), F.col("match.place.standing.business_id"), F.col("match.relevance"),
        F.col("match.place.standing.review_count"), F.col("match.place.standing.rating"),
    )
    left = match_queries(pages.where("not final"), token_index, location_keys)
    return early.unionByName(rank_matches(left, stats, key))
