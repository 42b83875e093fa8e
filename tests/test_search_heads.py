"""Pages from the heads of posting lists equal those of ranking every match."""

import random

import pytest
from pyspark.sql import functions as F

from spotrank.operators import search as se
from spotrank.operators import search_heads as sh


@pytest.fixture(scope="module")
def town(spark):
    """Two places; tokens from frequent to rare, some in names, some in categories, many ties."""
    rng = random.Random(3)
    words = ["taco", "bar", "grill", "pizza", "noodle", "rare"]
    tokens, keys, stats = [], [], []
    for b in (f"b{i:04d}" for i in range(900)):
        tokens += [(b, f, w) for i, w in enumerate(words) for f in ("name", "category") if rng.random() < 0.5 / (i + 1) ** 1.5]
        keys += [(b, "qa"), *([(b, "oak, qa")] if rng.random() < 0.1 else [])]
        if rng.random() < 0.8:
            stats.append((b, rng.randrange(1, 6), rng.choice([1.0, 2.5, 4.0, 5.0])))
    queries = [(" ".join(rng.sample([*words, "none"], n)), place) for n in (0, 1, 2, 3) for place in ("qa", "oak, qa", "", "zz") for _ in range(6)]
    return (
        spark.createDataFrame([*queries, ("taco", None)], "term_q string, location_norm string"),
        spark.createDataFrame(tokens, "business_id string, field string, token string"),
        spark.createDataFrame(keys, "business_id string, location_key string"),
        spark.createDataFrame(stats, "business_id string, review_count long, rating double"),
    )


@pytest.mark.parametrize("key", list(se.SORT_OPTIONS.values()))
def test_same_pages_as_from_all_matches(town, key):
    queries, tokens, keys, stats = town
    columns = [*se.QUERY, "rank", "business_id", "relevance", "review_count", "rating"]
    expected = sorted(map(repr, se.rank_matches(se.match_queries(queries, tokens, keys), stats, key).select(columns).collect()))
    for head in (20, 60):
        assert sorted(map(repr, sh.best_matches(queries, tokens, keys, stats, key, head).select(columns).collect())) == expected
    assert len(expected) > 200


def test_one_token_never_needs_more_than_the_head(town):
    queries, tokens, keys, stats = town
    pages = sh._pages_from_heads(queries, tokens, keys, stats, "best_match", 20)
    done = {(page.term_q.count(" ") + bool(page.term_q), page.final) for page in pages.collect()}
    assert {(0, True), (1, True), (2, False)} <= done and not {(0, False), (1, False)} & done
    lists = sh.posting_heads(queries.select("location_norm", F.lit("taco").alias("token")).distinct(), tokens, keys, stats, "rating", 20)
    assert lists.agg(F.max(F.size("entries"))).first()[0] == 20
