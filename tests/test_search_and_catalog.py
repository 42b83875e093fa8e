"""Search ranking, catalog statistics and addresses on the hand-sized town."""

import pytest
from pyspark.sql import functions as F

from spotrank.operators import catalog as cat
from spotrank.operators import search as se


def test_search_keys_escape_and_normalise(spark):
    forms = spark.createDataFrame(
        [(1, "\t50% OFF+more\n", " Ashgrove, QA ", "Rating"), (2, None, "qa", "Best Match"), (3, "x", "qa", "best match")],
        "request_id long, term string, location string, sort_label string",
    )
    keys = {r.request_id: r.search_key for r in se.search_keys(forms).collect()}
    assert keys == {1: "50%25 off%2Bmore+ashgrove, qa+rating", 2: "+qa+best_match"}


def test_key_and_normalisation_laws(spark):
    import random

    rng = random.Random(5)
    alphabet = ["a", "B", "%", "+", "%2B", "%25", " ", "\t", "\n", "　", "é", "Ｚ", ",", "&"]
    forms = [
        (i, "".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 6))),
         "".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 6))), rng.choice(list(se.SORT_OPTIONS)))
        for i in range(600)
    ]
    df = spark.createDataFrame(forms, "request_id long, term string, location string, sort_label string")
    keyed = se.keyed_forms(df).collect()
    by_key = {}
    for r in keyed:
        by_key.setdefault(r.search_key, set()).add((r.term_q, r.location_norm, r.sort_key))
    assert all(len(v) == 1 for v in by_key.values())  # different requests never share a key
    norm = se.normalize_forms(df)
    again = se.normalize_forms(norm.select("request_id", F.col("term_norm").alias("term"), F.col("location_norm").alias("location")))
    assert sorted(norm.collect()) == sorted(again.collect())
    for r in norm.collect():
        for v in (r.term_norm, r.location_norm):
            assert v == v.strip(" \t\n　") and v == v.lower()


def test_every_missed_search_key_gets_a_stored_page(spark, data_root, monkeypatch):
    from spotrank.plans import search

    written = {}
    monkeypatch.setattr(search, "write_pages_json", lambda pages, path: written.update(pages=pages))
    base = f"{data_root}/sf0.001"
    search.answer_search_requests(spark, base)
    stored = {r.search_key: len(r.page.businesses) for r in written["pages"].collect()}
    missed = {r.search_key for r in search.search_miss_requests(spark, base).collect()}
    assert set(stored) == missed and 0 in stored.values() and max(stored.values()) > 0


def test_line_breaks_after_a_zip_code_are_not_part_of_it(spark):
    from spotrank.operators.catalog import validate_catalog

    rows = [("a", "X", "S", "12345", 1.0, 1.0), ("b", "X", "S", "12345\n", 1.0, 1.0)]
    catalog = spark.createDataFrame(rows, "business_id string, city string, state string, zip_code string, latitude double, longitude double")
    assert [tuple(r) for r in validate_catalog(catalog).collect()] == [("b", "bad_zip")]


def test_searches_follow_the_stars_predicted_for_the_user(spark, data_root):
    from spotrank import tables
    from spotrank.plans import recommendation, search

    base = f"{data_root}/sf0.001"
    got = recommendation.personalised_search(spark, base).toPandas().sort_values(["request_id", "rank"])
    plain = search.search_top_best_match(spark, base).toPandas().sort_values(["request_id", "rank"])
    plain = plain.groupby("request_id").business_id.agg(list)
    users = tables.search_forms(spark, base).toPandas().set_index("request_id").user_id
    assert set(got.request_id) == set(plain.index) and got.score.notna().any()
    for request, rows in got.groupby("request_id"):
        scores = rows.score.tolist()
        n = rows.score.notna().sum()
        assert list(rows["rank"]) == list(range(1, len(rows) + 1)) and len(rows) == len(plain[request])
        assert rows.score.notna().tolist() == [True] * n + [False] * (len(rows) - n) and scores[:n] == sorted(scores[:n], reverse=True)
        if not n:
            assert list(rows.business_id) == plain[request]
        if users[request] is None:
            assert not n


def test_matches_of_a_search_are_shared_by_its_users(spark, data_root, monkeypatch):
    from spotrank.operators import search as operators
    from spotrank.plans import recommendation

    met, top_k = [], operators.top_k_by_dot
    monkeypatch.setattr(operators, "top_k_by_dot", lambda users, items, *args: met.append(items) or top_k(users, items, *args))
    recommendation.personalised_search(spark, f"{data_root}/sf0.001")
    assert met[0].count() == met[0].select("term_q", "location_norm", "item.business_id").distinct().count() > 0


def test_matches_are_not_shuffled(spark):
    import re

    catalog = spark.createDataFrame(
        [("a", "Blue Fish Bar", "Fish;Grill", "Elm", "QA", "1"), ("b", "Blue Bar", None, "Elm", "QA", "1"), ("c", "Fish", "Bar", "Oak", "QA", "2")],
        "business_id string, name string, categories string, city string, state string, zip_code string",
    )
    forms = spark.createDataFrame(
        [(1, "fish bar", "elm"), (2, "Fish  bar ", "ELM"), (3, "blue", "qa"), (4, None, "2"), (5, "fish soup", "elm"), (6, "fish", None)],
        "request_id long, term string, location string",
    )
    matches = se.match_forms(forms, cat.search_tokens(catalog), cat.location_keys(catalog))
    assert sorted(map(tuple, matches.collect())) == [(1, "a", 5), (2, "a", 5), (3, "a", 2), (3, "b", 2), (4, "c", 0)]
    assert not re.search(r"hashpartitioning\(term_q[^)]*business_id", matches._jdf.queryExecution().executedPlan().toString())
