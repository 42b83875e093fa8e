"""Approximate jobs against exact counts, and JSON pages against the ranked rows."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from spotrank import tables
from spotrank.operators import ratings
from spotrank.operators import search as se
from spotrank.plans import recommendation, reviews, search


@pytest.fixture()
def base(data_root):
    return os.path.join(data_root, "sf0.1")


def test_distinct_reviewers_within_ten_percent(spark, base):
    training = recommendation.training_rows(spark, base)
    exact = {(r.city, r.state): r.n_users for r in ratings.location_activity(training).collect()}
    approx = {(r.city, r.state): r.n_users_approx for r in recommendation.approx_distinct_reviewers_by_location(spark, base).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_star_quantiles_within_rank_error(spark, base):
    rated = tables.reviews(spark, base).where("stars IS NOT NULL").dropDuplicates(["review_id"])
    stars = {r.business_id: sorted(r.s) for r in rated.groupBy("business_id").agg(F.collect_list("stars").alias("s")).collect()}
    got = {r.business_id: (r.p50, r.p90) for r in reviews.approx_star_quantiles_by_business(spark, base).collect()}
    assert set(got) == set(stars)

    def allowed(values, q):
        n = len(values)
        lo, hi = max(q - 0.01, 0.0), min(q + 0.01, 1.0)
        return {values[max(math.ceil(x * n), 1) - 1] for x in (lo, hi, q)} | {
            v for i, v in enumerate(values, start=1) if lo * n <= i <= math.ceil(hi * n)
        }

    for bid, values in stars.items():
        assert got[bid][0] in allowed(values, 0.5) and got[bid][1] in allowed(values, 0.9)


def test_frequent_terms_bounds(spark, base):
    forms = se.normalize_forms(tables.search_forms(spark, base)).where("term_norm IS NOT NULL AND term_norm <> ''")
    n = forms.count()
    exact = {r.term_norm: r["count"] for r in forms.groupBy("term_norm").count().collect()}
    got = {r.term_norm: r.n_forms_approx for r in search.approx_frequent_search_terms(spark, base).collect()}
    assert all(t in got for t, c in exact.items() if c >= 0.01 * n)
    assert all(exact[t] >= 0.005 * n and abs(got[t] - exact[t]) <= 0.001 * n for t in got)


def test_json_pages_follow_the_ranking(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    pages = {r.search_key: json.loads(r.page) for r in search.search_pages_json(spark, base).collect()}
    stored = {r.search_key: r.business_ids for r in search.store_search_pages(spark, base).collect()}
    assert set(pages) == set(stored)
    for key, page in pages.items():
        assert [b["id"] for b in page["businesses"]] == stored[key]
        for b in page["businesses"]:
            assert set(b) == {"id", "name", "image_url", "review_count", "rating", "location"}
            assert isinstance(b["review_count"], str) and b["review_count"].isdigit()
            assert set(b["location"]) == {"address1", "city", "state", "zip_code"}


def test_latest_location_recommendations_stay_in_place(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    recs = recommendation.recommend_for_latest_location(spark, base).toPandas()
    training = recommendation.training_rows(spark, base).toPandas()
    where = training.groupby(["city", "state"])["business_id"].agg(set)
    for user, group in recs.groupby("user_id"):
        (city, state), = set(zip(group.city, group.state))
        group = group.sort_values("rank")
        assert len(group) == min(10, len(where[(city, state)]))
        assert set(group.business_id) <= where[(city, state)] and group.business_id.is_unique
        assert (group.score.diff().dropna() <= 0).all()
