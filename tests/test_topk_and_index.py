"""The pruned top-k and the distributed dense index against plain brute force."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spotrank.operators import topk
from spotrank.operators.indexing import dense_index
from spotrank.operators.topk import top_k_brute_force, top_k_by_dot


def _vectors(rng, n, zero_share=0.05, dup_share=0.2):
    out = []
    for _ in range(n):
        r = rng.random()
        if r < zero_share:
            out.append((0.0, 0.0))
        elif r < zero_share + dup_share and out:
            out.append(out[-1])  # exact ties
        else:
            out.append((rng.choice([0.0, rng.random()]), rng.random() * 3))
    return out


@pytest.mark.parametrize("score_type", ["double", "float", "rounded"])
def test_pruned_top_k_equals_brute_force(spark, score_type):
    rng = random.Random(7)
    items, queries, excluded = [], [], []
    for g in range(3):
        n_items = [1, 40, 400][g]
        for i, (a, b) in enumerate(_vectors(rng, n_items)):
            items.append((f"g{g}", f"i{i:04d}", a, b))
        for q, (a, b) in enumerate(_vectors(rng, 60)):
            k = rng.choice([0, 1, 3, 10, 50])
            queries.append((f"g{g}", f"q{g}-{q}", a, b, k))
            for _ in range(rng.choice([0, 0, 5, 30])):
                excluded.append((f"g{g}", f"q{g}-{q}", f"i{rng.randrange(n_items):04d}"))
    items_df = spark.createDataFrame(items, "g string, item string, v0 double, v1 double")
    q_df = spark.createDataFrame(queries, "g string, q string, q0 double, q1 double, k int")
    ex_df = spark.createDataFrame(excluded, "g string, q string, item string")
    for exclude in (None, ex_df):
        fast = top_k_by_dot(q_df, items_df, ["g"], "q", "item", "k", exclude=exclude, score_type=score_type, sectors=8)
        slow = top_k_brute_force(q_df, items_df, ["g"], "q", "item", "k", exclude=exclude, score_type=score_type)
        assert sorted(fast.collect()) == sorted(slow.collect())


def test_many_tied_items_give_the_smallest_keys(spark):
    items = [("g", f"i{i:04d}", *[(1.0, 1.0), (2.0, 0.5), (0.0, 0.0)][i % 3]) for i in range(900)]
    queries = [("g", "a", 1.0, 1.0, 5), ("g", "b", 0.0, 2.0, 300), ("g", "none", 0.0, 0.0, 7)]
    items = spark.createDataFrame(items, "g string, item string, v0 double, v1 double").repartition(4)
    queries = spark.createDataFrame(queries, "g string, q string, q0 double, q1 double, k int")
    fast = top_k_by_dot(queries, items, ["g"], "q", "item", "k")
    assert sorted(fast.collect()) == sorted(top_k_brute_force(queries, items, ["g"], "q", "item", "k").collect())


def test_a_query_with_many_excluded_items_is_searched_apart(spark, monkeypatch):
    monkeypatch.setattr(topk, "_SHALLOW", 32)
    rng = random.Random(9)
    items = [(g, f"i{i:04d}", a, b) for g in ("g", "h") for i, (a, b) in enumerate(_vectors(rng, 500))]
    queries = [(g, f"{g}{q}", a, b, 10) for g in ("g", "h") for q, (a, b) in enumerate(_vectors(rng, 20))]
    items = spark.createDataFrame(items, "g string, item string, v0 double, v1 double")
    queries = spark.createDataFrame(queries, "g string, q string, q0 double, q1 double, k int")
    excluded = spark.createDataFrame([("g", "g3", f"i{i:04d}") for i in range(450)] + [("h", "h1", "i0001")], "g string, q string, item string")
    fast = top_k_by_dot(queries, items, ["g"], "q", "item", "k", exclude=excluded)
    assert sorted(fast.collect()) == sorted(top_k_brute_force(queries, items, ["g"], "q", "item", "k", exclude=excluded).collect())


def test_dense_index_with_one_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", f"id{i:05d}", rng.randrange(5)) for i in range(3000)]
    rows += [(f"g{j}", f"id{i:05d}", rng.randrange(5)) for j in range(20) for i in range(rng.randrange(1, 30))]
    df = spark.createDataFrame(rows, "g string, id string, n int").repartition(7)
    got = dense_index(df, ["g"], [F.col("n").desc(), F.col("id").asc()], "idx")
    assert got.schema["idx"].dataType.simpleString() == "bigint"  # a table may have over 2^31 rows
    w = Window.partitionBy("g").orderBy(F.col("n").desc(), F.col("id").asc())
    want = df.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    assert sorted(got.select("g", "id", "n", "idx").collect()) == sorted(want.collect())


def test_joint_index_equals_separate_indexes(spark, data_root):
    import os

    from spotrank.operators.indexing import index_businesses, index_users, index_users_and_businesses
    from spotrank.plans import recommendation

    training = recommendation.training_rows(spark, os.path.join(data_root, "odd"))
    users, businesses = index_users_and_businesses(training)
    assert sorted(users.collect()) == sorted(index_users(training).collect())
    assert sorted(businesses.collect()) == sorted(index_businesses(training).collect())


def test_index_matches_string_indexer_in_one_location(spark, data_root):
    import os

    from pyspark.ml.feature import StringIndexer

    from spotrank.operators.indexing import index_users
    from spotrank.plans import recommendation

    training = recommendation.training_rows(spark, os.path.join(data_root, "sf0.01"))
    busiest = training.groupBy("city", "state").count().orderBy(F.col("count").desc(), "city", "state").first()
    here = training.where((F.col("city") == busiest.city) & (F.col("state") == busiest.state))
    labels = StringIndexer(inputCol="user_id", outputCol="i", stringOrderType="frequencyDesc").fit(here).labels
    ours = [r.user_id for r in index_users(here).orderBy("user_index").collect()]
    assert ours == list(labels)
