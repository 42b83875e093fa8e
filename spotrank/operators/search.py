"""Search: normalise forms, match businesses by term and location, rank, and page.

Matching works on distinct (term, location) pairs, never on raw forms, so a
popular query is answered once however often it is asked.  It is an equi-join
of the query's location and first token against an inverted index keyed by
(location key, token): a business is found only through a token it really has
in a location it really answers to, so no query ever meets the whole catalog.
A query matches a business when all its distinct tokens are found; relevance
is 2 per token in the name plus 1 per token in the categories.  A query without
tokens matches every business of the location.

Ranking keeps the best twenty per query with ``row_number``, which Spark plans
as a partial ``WindowGroupLimit`` before the shuffle, so even a query matching a
whole busy state moves only twenty rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrank.functions.text import escape_key_part, normalize_text, tokens
from spotrank.operators.topk import top_k_by_dot
from spotrank.session import cut_lineage

PAGE_SIZE = 20
QUERY = ["term_q", "location_norm"]

# The three sort labels the client offers and the sort keys they stand for.
SORT_OPTIONS = {"Best Match": "best_match", "Rating": "rating", "Review Count": "review_count"}


def normalize_forms(forms: DataFrame) -> DataFrame:
    """(request_id, term_norm, location_norm): trimmed of all white space, lower-cased."""
    return forms.select(
        "request_id",
        normalize_text("term").alias("term_norm"),
        normalize_text("location").alias("location_norm"),
    )


def sort_key(label: Column) -> Column:
    """The sort key of an exact sort label, or null for any other label."""
    options = F.create_map(*[F.lit(x) for pair in SORT_OPTIONS.items() for x in pair])
    return F.try_element_at(options, label)


def resolve_sort_options(forms: DataFrame) -> DataFrame:
    """(request_id, sort_key); null marks a form whose label is not offered (rejected)."""
    return forms.select("request_id", sort_key(F.col("sort_label")).alias("sort_key"))


def key_of(term_norm: Column, location_norm: Column, key: Column) -> Column:
    """Storage key: escaped term + '+' + escaped location + '+' + sort key."""
    return F.concat(
        escape_key_part(F.coalesce(term_norm, F.lit(""))),
        F.lit("+"),
        escape_key_part(F.coalesce(location_norm, F.lit(""))),
        F.lit("+"),
        key,
    )


def keyed_forms(forms: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid forms with their query and key.

    (request_id, term_norm, location_norm, term_q, sort_key, search_key, *carry); forms
    with an unknown label are left out.  The key reads a null term or location
    as '', so term_q and location_norm do too: one key, one query.
    """
    normalized = forms.select(
        "request_id",
        normalize_text("term").alias("term_norm"),
        normalize_text("location").alias("location_norm"),
        sort_key(F.col("sort_label")).alias("sort_key"),
        *carry,
    ).where(F.col("sort_key").isNotNull())
    return normalized.select(
        "request_id",
        "term_norm",
        F.coalesce(F.col("location_norm"), F.lit("")).alias("location_norm"),
        F.coalesce(F.col("term_norm"), F.lit("")).alias("term_q"),
        "sort_key",
        key_of(F.col("term_norm"), F.col("location_norm"), F.col("sort_key")).alias("search_key"),
        *carry,
    )


def search_keys(forms: DataFrame) -> DataFrame:
    return keyed_forms(forms).select("request_id", "search_key")


def business_postings(token_index: DataFrame, location_keys: DataFrame) -> DataFrame:
    """Inverted index (location_norm, token, worth, business_id, words).

    A token is worth 2 in the name plus 1 in the categories; ``words`` maps all the business's tokens to their worth.
    """
    names, categories = (F.collect_set(F.when(F.col("field") == field, F.col("token"))) for field in ("name", "category"))
    words = token_index.groupBy("business_id").agg(names.alias("names"), categories.alias("categories"))
    worth = lambda token: F.array_contains("names", token).cast("int") * 2 + F.array_contains("categories", token).cast("int")
    every = F.array_union("names", "categories")
    words = words.select("business_id", F.map_from_arrays(every, F.transform(every, worth)).alias("words"))
    located = location_keys.withColumnRenamed("location_key", "location_norm").join(words, "business_id")
    return located.select("location_norm", "business_id", "words", F.explode("words").alias("token", "worth"))


def _matches(asked: DataFrame, token_index: DataFrame, location_keys: DataFrame) -> DataFrame:
    """``asked`` rows (term_q, location_norm and others) with each ``business_id`` that matches and its ``relevance``.

    A query meets the businesses that have its first token, and their other tokens are looked up
    there and then.  So matches, which are many more than queries and businesses, are never shuffled.
    """
    asked = asked.where(F.col("location_norm").isNotNull() & (F.col("location_norm") != "")).withColumn("_tokens", tokens("term_q"))
    with_terms = asked.where(F.size("_tokens") > 0).select(
        *asked.columns, F.col("_tokens")[0].alias("token"), F.slice("_tokens", 2, F.size("_tokens")).alias("_others")
    )
    # null if the business lacks a token
    others = F.aggregate("_others", F.lit(0), lambda total, token: total + F.try_element_at("words", token))
    found = business_postings(token_index, location_keys).join(with_terms, ["location_norm", "token"]).withColumn(
        "relevance", F.col("worth") + F.when(F.size("_others") > 0, others).otherwise(0)
    ).where(F.col("relevance").isNotNull())
    everything = location_keys.withColumnRenamed("location_key", "location_norm").join(
        asked.where(F.size("_tokens") == 0), "location_norm"
    ).withColumn("relevance", F.lit(0))
    columns = [*(c for c in asked.columns if c != "_tokens"), "business_id", "relevance"]
    return found.select(columns).unionByName(everything.select(columns))


def match_queries(queries: DataFrame, token_index: DataFrame, location_keys: DataFrame) -> DataFrame:
    """Matches of distinct queries (term_q, location_norm): (term_q, location_norm, business_id, relevance)."""
    return _matches(queries.select(*QUERY).distinct(), token_index, location_keys)


def match_forms(forms: DataFrame, token_index: DataFrame, location_keys: DataFrame) -> DataFrame:
    """(request_id, business_id, relevance) for every form, whatever its sort label.

    Equal queries of one input partition are matched once, so no list of their forms outgrows a partition.
    """
    normalized = normalize_forms(forms).select(
        "request_id", F.coalesce("term_norm", F.lit("")).alias("term_q"), "location_norm", F.spark_partition_id().alias("_part")
    )
    asked = normalized.groupBy(*QUERY, "_part").agg(F.collect_list("request_id").alias("_forms")).drop("_part")
    matches = _matches(asked, token_index, location_keys)
    return matches.select(F.explode("_forms").alias("request_id"), "business_id", "relevance")


def order_for(key: str) -> list[Column]:
    """Ordering of matches for a sort key; ties end with the business id."""
    if key == "best_match":
        return [F.col("relevance").desc(), F.col("review_count").desc(), F.col("business_id").asc()]
    if key == "rating":
        return [F.col("rating").desc_nulls_last(), F.col("review_count").desc(), F.col("business_id").asc()]
    if key == "review_count":
        return [F.col("review_count").desc(), F.col("business_id").asc()]
    raise ValueError(f"unknown sort key {key!r}")


def rank_matches(matches: DataFrame, stats: DataFrame, key: str | list[Column], part: list[str] | None = None) -> DataFrame:
    """Best ``PAGE_SIZE`` matches per query in the order of a sort key or of columns, with a 1-based ``rank``.

    matches: part + [business_id, relevance]; stats: (business_id, review_count, rating).
    """
    part = part or QUERY
    w = Window.partitionBy(*part).orderBy(*(order_for(key) if isinstance(key, str) else key))
    return (
        matches.join(stats, "business_id", "left")
        .withColumn("review_count", F.coalesce("review_count", F.lit(0)).cast("long"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= PAGE_SIZE)
    )


def ranked_pages_for_keys(
    keys: DataFrame, token_index: DataFrame, location_keys: DataFrame, stats: DataFrame
) -> DataFrame:
    """Computed top-20 of distinct keys (search_key, term_q, location_norm, sort_key).

    Returns (search_key, rank, business_id, relevance, review_count, rating); each
    key is ranked once, in its own order only.
    """
    distinct_keys = keys.select("search_key", *QUERY, "sort_key").distinct()
    matches = distinct_keys.join(match_queries(distinct_keys, token_index, location_keys), QUERY)
    # Where a key doesn't sort by relevance or rating, that column is null for all its matches.
    order = [
        F.when(F.col("sort_key") == "best_match", F.col("relevance")).desc(),
        F.when(F.col("sort_key") == "rating", F.col("rating")).desc_nulls_last(),
        F.col("review_count").desc(), F.col("business_id").asc(),
    ]
    return rank_matches(matches, stats, order, ["search_key"]).select(
        "search_key", "rank", "business_id", "relevance", "review_count", "rating"
    )


def personal_ranking(forms: DataFrame, index, catalog: DataFrame, models) -> DataFrame:
    """(request_id, rank, business_id, score, relevance): each form's matches by the stars predicted for its user.

    index: the search index (``match`` and ``stats``); models: the locations' factor tables.  Matches
    without a score (no user, or user or business unknown to the business's location) come last, in
    the order of relevance.  Equal searches of one user are ranked once.

    Users never meet all matches of their search.  Those with a model get their best scored matches
    of each location by the exact pruned top-k, and share the first unscored ones with all others.
    """
    asked = normalize_forms(forms).join(forms.select("request_id", "user_id"), "request_id").select(
        "request_id", F.coalesce("term_norm", F.lit("")).alias("term_q"), "location_norm",
        F.col("user_id").isNull().alias("anonymous"), F.coalesce("user_id", F.lit("")).alias("user_id"),
    )
    who, place = [*QUERY, "anonymous", "user_id"], [*QUERY, "city", "state"]
    searches = cut_lineage(asked.select(*who).distinct(), "searches")
    # "item" sorts matches by relevance, review count and id.
    item = F.struct((-F.col("relevance")).alias("r"), (-F.coalesce("review_count", F.lit(0)).cast("long")).alias("n"), "business_id")
    matches = index.match(searches).join(index.stats, "business_id", "left").join(
        catalog.select("business_id", "city", "state"), "business_id"
    ).join(models.business_factors, ["city", "state", "business_id"], "left")
    matches = cut_lineage(matches.select(*place, item.alias("item"), F.col("f0").alias("v0"), F.col("f1").alias("v1")), "matches")

    rated = matches.where(F.col("v0").isNotNull())
    users = models.user_factors.select("city", "state", "user_id", F.col("f0").alias("q0"), F.col("f1").alias("q1"))
    known = searches.where(~F.col("anonymous")).join(rated.select(*place).distinct(), QUERY).join(users, ["city", "state", "user_id"])
    known = cut_lineage(known.select(*place, "user_id", "q0", "q1", F.lit(PAGE_SIZE).alias("k")), "known_users")
    scored = top_k_by_dot(known, rated, place, "user_id", "item", "k").select(*QUERY, F.lit(False).alias("anonymous"), "user_id", "item", "score")

    def first(part: list[Column | str], rows: DataFrame) -> DataFrame:
        return rows.withColumn("at", F.row_number().over(Window.partitionBy(*part).orderBy("item"))).where(F.col("at") <= PAGE_SIZE).drop("at")

    persons = known.select(*QUERY, F.lit(False).alias("anonymous"), "user_id").distinct()
    plain = searches.join(persons, who, "left_anti").join(first(QUERY, matches.select(*QUERY, "item")), QUERY)
    heads = first([*place, "unrated"], matches.select(*place, "item", F.col("v0").isNull().alias("unrated")))
    here = known.select(*place, "user_id", F.lit(True).alias("here"))
    others = persons.join(heads, QUERY).join(here, [*place, "user_id"], "left").where(F.col("unrated") | F.col("here").isNull())
    unscored = plain.select(*who, "item").unionByName(others.select(*who, "item")).withColumn("score", F.lit(None).cast("float"))

    order = Window.partitionBy(*who).orderBy(F.col("score").desc_nulls_last(), "item")
    ranked = scored.unionByName(unscored).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PAGE_SIZE)
    return asked.join(ranked, who).select("request_id", "rank", "item.business_id", "score", (-F.col("item.r")).alias("relevance"))
