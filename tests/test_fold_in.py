"""A folded-in vector is the best one without negative parts."""

import random

import numpy as np

from spotrank.operators.fold_in import user_factors


def test_no_other_vector_fits_better(spark):
    rng = random.Random(4)
    vectors = {f"b{i}": (rng.random() * 2, rng.choice([0.0, rng.random() * 3])) for i in range(12)}
    ratings = [("A", "S", f"u{u}", rng.choice(list(vectors)), rng.randint(1, 5)) for u in range(40) for _ in range(rng.randint(1, 8))]
    businesses = spark.createDataFrame([("A", "S", b, *v) for b, v in vectors.items()], "city string, state string, business_id string, f0 double, f1 double")
    table = spark.createDataFrame([*ratings, ("A", "S", "u99", "unknown", 5)], "city string, state string, user_id string, business_id string, stars int")
    found = {r.user_id: r for r in user_factors(table, businesses).collect()}
    assert set(found) == {f"u{u}" for u in range(40)}
    steps = [(a, b) for a in (-1e-3, 0, 1e-3) for b in (-1e-3, 0, 1e-3)]
    for user, r in found.items():
        rated = [(np.array(vectors[b]), s) for _, _, u, b, s in ratings if u == user]
        assert r.n_ratings == len(rated) and min(r.f0, r.f1) >= 0

        def loss(u):
            return sum((s - u @ b) ** 2 for b, s in rated) + 0.3 * len(rated) * u @ u

        best = loss(np.array([r.f0, r.f1]))
        assert all(best <= loss(np.maximum([r.f0 + a, r.f1 + b], 0)) + 1e-9 for a, b in steps)
