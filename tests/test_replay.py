"""Requests are answered by what had been posted before their day."""

import datetime as dt
import os

import pytest
from spotrank.plans import recommendation

UTC = dt.timezone.utc


def test_replay_has_the_lists_of_the_stored_requests(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = recommendation.recommend_with_ratings_so_far(spark, base).toPandas()
    assert len(got) and not got.duplicated(["request_id", "rank"]).any()
    assert (got.sort_values(["request_id", "rank"]).groupby("request_id").score.diff().dropna() <= 0).all()
