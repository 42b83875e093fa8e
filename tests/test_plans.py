"""Physical-plan properties the jobs rely on at scale."""

import os

from spotrank.plans import recommendation, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_limit_before_the_shuffle(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    for df in (search.search_top_best_match(spark, base), recommendation.score_top_k_fixed_factors(spark, base)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_training_scan_prunes_and_pushes_down(spark, data_root):
    plan = _plan(recommendation.training_rows(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<review_id:string,user_id:string,business_id:string,stars:int>" in plan
    assert "IsNotNull(user_id)" in plan and "IsNotNull(stars)" in plan
    assert "SortAggregate" not in plan
