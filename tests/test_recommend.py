"""Per-location factorisation and recommendation."""

import os

import numpy as np
import pytest

from spotrank.operators import ratings, recommend
from spotrank.plans import recommendation


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, user_id string, count int, city string, state string")


def _kkt_residual(a, b, x):
    g = a @ x - b
    res = np.where(x > 0, np.abs(g), np.maximum(0.0, -g))
    return float(res.max()) / max(1.0, float(np.abs(b).max()))


def test_factor_laws_on_sf001(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    training = recommendation.training_rows(spark, base)
    factors = recommendation.train_location_models(spark, base)
    f = factors.toPandas()
    t = training.toPandas()
    assert (f["features"].map(len) == 2).all()
    feats = np.stack(f["features"].to_numpy())
    assert np.isfinite(feats).all() and (feats >= 0).all()
    # every id of every location appears exactly once, nothing else does
    assert not f.duplicated(["city", "state", "kind", "id"]).any()
    users = set(map(tuple, t[["city", "state", "user_id"]].drop_duplicates().to_numpy()))
    items = set(map(tuple, t[["city", "state", "business_id"]].drop_duplicates().to_numpy()))
    assert set(map(tuple, f[f.kind == "user"][["city", "state", "id"]].to_numpy())) == users
    assert set(map(tuple, f[f.kind == "business"][["city", "state", "id"]].to_numpy())) == items
    vec = {(r.city, r.state, r.kind, r.id): np.asarray(r.features, dtype=np.float64) for r in f.itertuples()}
    worst, sq_err, sq_mean = 0.0, 0.0, 0.0
    mean = t["stars"].mean()
    for (city, state, user), rows in t.groupby(["city", "state", "user_id"]):
        v = np.stack([vec[(city, state, "business", b)] for b in rows["business_id"]])
        r = rows["stars"].to_numpy(dtype=np.float64)
        a = v.T @ v + 0.3 * len(r) * np.eye(2)
        x = vec[(city, state, "user", user)]
        worst = max(worst, _kkt_residual(a, v.T @ r, x))
        sq_err += float(((v @ x - r) ** 2).sum())
        sq_mean += float(((r - mean) ** 2).sum())
    assert worst < 1e-4
    assert sq_err < sq_mean


def test_recommend_top_k_laws_on_sf001(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    recs = recommendation.recommend_top_k(spark, base).toPandas()
    requests = recommendation.tables.rec_requests(spark, base).toPandas().set_index("request_id")
    training = recommendation.training_rows(spark, base).toPandas()
    per_location = training.groupby(["city", "state"])["business_id"].agg(set)
    known = set(map(tuple, training[["city", "state", "user_id"]].drop_duplicates().to_numpy()))
    answerable = {i for i, r in requests.iterrows() if r["count"] > 0 and (r.city, r.state, r.user_id) in known}
    assert set(recs.request_id) == answerable
    for request_id, group in recs.groupby("request_id"):
        req = requests.loc[request_id]
        group = group.sort_values("rank")
        candidates = per_location[(req.city, req.state)]
        assert len(group) == min(req["count"], len(candidates))
        assert set(group.business_id) <= candidates and group.business_id.is_unique
        assert (np.diff(group.score.to_numpy()) <= 0).all()


def test_busiest_location_list(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    training = recommendation.training_rows(spark, base).toPandas()
    top = recommendation.recommend_top10_busiest_location(spark, base).toPandas().sort_values("rank")
    city, state = training.groupby(["city", "state"]).size().sort_values(ascending=False).index[0]
    there = training[(training.city == city) & (training.state == state)]
    assert set(top.city) == {city} and set(top.state) == {state} and top.user_id.nunique() == 1
    assert there.user_id.value_counts()[top.user_id.iloc[0]] == there.user_id.value_counts().max()
    assert len(top) == min(10, there.business_id.nunique()) and set(top.business_id) <= set(there.business_id)


def _bases(root):
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def test_unrated_and_all_users_laws(spark, data_root):
    for base in _bases(data_root):
        training = recommendation.training_rows(spark, base).toPandas()
        rated = set(map(tuple, training[["city", "state", "user_id", "business_id"]].to_numpy()))
        per_location = training.groupby(["city", "state"])["business_id"].agg(set)
        requests = recommendation.tables.rec_requests(spark, base).toPandas().set_index("request_id")

        unrated = recommendation.recommend_unrated_top_k(spark, base).toPandas()
        for request_id, group in unrated.groupby("request_id"):
            req = requests.loc[request_id]
            mine = {b for (c, s, u, b) in rated if (c, s, u) == (req.city, req.state, req.user_id)}
            assert mine, "a user without ratings there gets no rows"
            left = per_location[(req.city, req.state)] - mine
            assert len(group) == min(req["count"], len(left))
            assert set(group.business_id) <= left and group.business_id.is_unique
            assert (group.sort_values("rank").score.diff().dropna() <= 0).all()

        everyone = recommendation.recommend_all_users_by_location(spark, base).toPandas()
        users = set(map(tuple, training[["city", "state", "user_id"]].drop_duplicates().to_numpy()))
        assert set(map(tuple, everyone[["city", "state", "user_id"]].drop_duplicates().to_numpy())) == users
        for (city, state, user), group in everyone.groupby(["city", "state", "user_id"]):
            candidates = per_location[(city, state)]
            assert len(group) == min(10, len(candidates)) and group.business_id.is_unique
            assert set(group.business_id) <= candidates
            assert sorted(group["rank"]) == list(range(1, len(group) + 1))
            assert (group.sort_values("rank").score.diff().dropna() <= 0).all()


def test_empty_training_gives_no_rows(spark):
    empty = spark.createDataFrame([], "city string, state string, review_id string, user_id string, business_id string, stars int")
    models = recommend.train_location_models(empty)
    assert models.user_factors.count() == 0 and models.business_factors.count() == 0
    req = _requests(spark, [(1, "u", 10, "A", "B")])
    assert recommend.recommend_requests(req, models, rated=recommend.rated_pairs(empty)).count() == 0


def test_fit_summary_bounds_the_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    training = recommendation.training_rows(spark, base).toPandas()
    got = recommendation.location_model_fit_summary(spark, base).toPandas().set_index(["city", "state"])
    want = training.groupby(["city", "state"]).stars.agg(n="size", rms=lambda x: (x.astype(float) ** 2).mean() ** 0.5)
    assert set(got.index) == set(want.index) and (got.iterations == 5).all()
    assert (got.n_rows == want.n[got.index]).all() and (got.train_rmse <= want.rms[got.index] * 1.0001).all()


def test_one_business_by_id(spark, data_root):
    from spotrank.plans import catalog

    base = os.path.join(data_root, "sf0.001")
    records = {r.business_id: r for r in catalog.business_records(spark, base).collect()}
    known = sorted(records)[0]
    assert catalog.business_by_id(spark, base, known).collect() == [records[known]]
    assert catalog.business_by_id(spark, base, "unknown").count() == 0


def test_coverage_counts_businesses_in_lists(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = recommendation.recommendation_coverage(spark, base).toPandas().set_index(["city", "state"])
    catalog = recommendation.tables.catalog(spark, base).toPandas().dropna(subset=["city", "state"])
    training = recommendation.training_rows(spark, base).toPandas().groupby(["city", "state"])
    assert got.n_businesses.to_dict() == catalog.groupby(["city", "state"]).business_id.nunique().to_dict()
    assert got.n_candidates[got.n_candidates > 0].to_dict() == training.business_id.nunique().to_dict()
    assert (got.n_recommended <= got.n_candidates).all() and (got.n_recommended >= got.n_candidates.clip(upper=10)).all()
    assert (got.coverage == got.n_recommended / got.n_businesses).all()


def test_evaluation_scores_known_users_and_businesses(spark):
    place = "city string, state string, "
    models = recommend.LocationModels(
        spark.createDataFrame([("A", "X", "u1", 1.0, 2.0)], place + "user_id string, f0 double, f1 double"),
        spark.createDataFrame([("A", "X", "b1", 2.0, 1.0)], place + "business_id string, f0 double, f1 double"),
    )
    rows = place + "user_id string, business_id string, stars int"
    training = spark.createDataFrame([("A", "X", "u1", "b1", 2), ("A", "X", "u1", "b1", 4)], rows)
    new = [("A", "X", "u1", "b1", 5), ("A", "X", "u1", "b1", 1), ("A", "X", "u2", "b1", 5), ("B", "X", "u1", "b1", 5)]
    got = {r.city: tuple(r)[2:] for r in recommend.evaluate(spark.createDataFrame(new, rows), training, models).collect()}
    # predictions of 4 miss by 1 and 3, the mean of 3 by 2 and 2
    assert got == {"A": (3, 2, pytest.approx(5**0.5), 2.0), "B": (1, 0, None, None)}


def test_saved_lists_answer_requests_by_location(spark):
    from spotrank.operators.mllib_fit import answer_from_saved_lists

    place = "city string, state string, "
    users = spark.createDataFrame([("A", "X", "u1", 0), ("B", "X", "u1", 0)], place + "user_id string, user_index int")
    businesses = spark.createDataFrame(
        [("A", "X", "a0", 0), ("A", "X", "a1", 1), ("B", "X", "b0", 0)], place + "business_id string, business_index int"
    )
    saved = spark.createDataFrame(
        [("A", "X", 0, [(1, 9.0), (0, 8.0)]), ("B", "X", 0, [(0, 7.0)])],
        place + "user_index int, recommendations array<struct<business_index: int, rating: float>>",
    )
    asked = _requests(spark, [
        (1, "u1", 10, "A", "X"), (2, "u1", 1, "A", "X"), (3, "u1", 5, "B", "X"), (4, "u1", 0, "A", "X"),
        (5, "u2", 5, "A", "X"), (6, "u1", 5, "a", "X"), (7, "u1", 5, None, "X"),
    ])
    got = sorted(map(tuple, answer_from_saved_lists(asked, saved, users, businesses).collect()))
    assert got == [(1, 1, "a1", 9.0), (1, 2, "a0", 8.0), (2, 1, "a1", 9.0), (3, 1, "b0", 7.0)]
