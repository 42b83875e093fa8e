"""Exact top-k by dot product of non-negative rank-2 vectors, without scoring every pair.

Scoring every user against every business of a location costs users x businesses,
which explodes in a busy location.  For non-negative 2-vectors the score of item
v for query q is |q| * f_v(theta) with f_v(theta) = v0 cos(theta) + v1 sin(theta)
and theta = atan2(q1, q0) in [0, pi/2].  Split that range into sectors.  Within
a sector [a, b], f_v is concave, so f_v >= min(f_v(a), f_v(b)) = lb, and since
cos falls and sin rises, f_v <= v0 cos(a) + v1 sin(b) = ub.  If L is the D-th
largest lb in the sector, every query in the sector has at least D items scoring
>= L * |q|, so an item with ub < L can never be among its best D.  Keeping items
with ub >= L (minus a rounding margin) is therefore exact, and the candidate
lists stay close to D long whatever the location's size.

Of items with equal vectors, which tie for every query, only the D first by key are kept.

A query's required depth D is its k plus the number of items excluded for it,
rounded up to a power of two so that few thresholds are needed.  A query with very many
excluded items is searched apart, so that it deepens no other query's search.  Queries whose
vector is zero score every item 0; their candidates are the D smallest item ids.

``top_k_brute_force`` scores every pair; tests compare against it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrank.session import cut_lineage

_MARGIN = 1e-6  # relative slack on thresholds, far above float rounding
_DIGITS = 6  # of "rounded" scores, which tie if they agree so far
_SHALLOW = 256  # deeper queries are searched apart, among the items of their own groups


def _score(q0: Column, q1: Column, v0: Column, v1: Column, score_type: str) -> Column:
    dot = q0 * v0 + q1 * v1
    if score_type == "rounded":
        return F.round(dot, _DIGITS)
    return dot.cast("float") if score_type == "float" else dot


def _rank_top(
    scored: DataFrame, part: Sequence[str], item_key: str, k_col: str, k_max: int
) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.col("score").desc(), F.col(item_key).asc())
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k_max))
        .where(F.col("rank") <= F.col(k_col))
    )


def _max_of(df: DataFrame, col: str) -> int:
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def top_k_brute_force(
    queries: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str],
    query_key: str,
    item_key: str,
    k_col: str,
    *,
    exclude: DataFrame | None = None,
    score_type: str = "float",
) -> DataFrame:
    """Score every (query, item) pair of a group and keep each query's best k."""
    group = list(group_cols)
    q = queries.where(F.col(k_col) > 0)
    k_max = _max_of(q, k_col)
    pairs = q.join(items, group)
    if exclude is not None:
        pairs = pairs.join(exclude.select(*group, query_key, item_key), [*group, query_key, item_key], "left_anti")
    scored = pairs.withColumn("score", _score(F.col("q0"), F.col("q1"), F.col("v0"), F.col("v1"), score_type))
    ranked = _rank_top(scored, [*group, query_key], item_key, k_col, max(k_max, 1))
    return ranked.select(*group, query_key, "rank", item_key, "score")


def top_k_by_dot(
    queries: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str],
    query_key: str,
    item_key: str,
    k_col: str,
    *,
    exclude: DataFrame | None = None,
    score_type: str = "float",
    sectors: int = 16,
) -> DataFrame:
    """Best ``k_col`` items per query by dot product, ties by ascending item key.

    queries: group_cols + [query_key, q0, q1, k_col]; items: group_cols + [item_key,
    v0, v1]; all vectors non-negative.  ``exclude`` lists (group_cols, query_key,
    item_key) pairs that are not candidates.  Returns group_cols + [query_key,
    rank, item_key, score]; a query gets min(k, candidates) rows, none if k <= 0.
    Scores are "double", "float" or "rounded" to six decimals before they are ranked.
    """
    group = list(group_cols)
    q = queries.where(F.col(k_col) > 0)
    if exclude is not None:
        excl = exclude.select(*group, query_key, item_key).distinct()
        n_excl = excl.groupBy(*group, query_key).agg(F.count(F.lit(1)).alias("_nx"))
        q = q.join(n_excl, [*group, query_key], "left").withColumn("_nx", F.coalesce("_nx", F.lit(0)))
    else:
        q = q.withColumn("_nx", F.lit(0))
    need = (F.col(k_col) + F.col("_nx")).cast("double")
    width = math.pi / 2 / sectors
    theta = F.atan2(F.col("q1"), F.col("q0"))
    q = q.withColumn(
        "_depth", F.pow(F.lit(2.0), F.ceil(F.log2(need))).cast("long")
    ).withColumn(
        "_sector",
        F.when((F.col("q0") == 0) & (F.col("q1") == 0), F.lit(-1)).otherwise(
            F.least(F.greatest(F.floor(theta / F.lit(width)).cast("int"), F.lit(0)), F.lit(sectors - 1))
        ),
    )
    # The queries feed a few driver-side maxima and the scoring joins; one
    # written copy saves recomputing their upstream joins for each.
    q = cut_lineage(q, "topk_queries")
    deep = F.col("_depth") > _SHALLOW
    parts = q.groupBy(deep.alias("deep")).agg(F.max("_depth").alias("d"), F.max(k_col).alias("k")).collect()
    if not parts:
        return top_k_brute_force(queries.limit(0), items, group, query_key, item_key, k_col, score_type=score_type)
    items = items.select(*group, item_key, "v0", "v1")
    slack = 1e-12
    if score_type == "rounded":  # bounds are for queries of length 1, so short queries need a wider one
        shortest = q.where("_sector >= 0").agg(F.min(F.hypot("q0", "q1"))).first()[0]
        slack += 10.0**-_DIGITS / (shortest or 1.0)
    found = []
    for part in parts:
        some = q.where(deep if part.deep else ~deep)
        among = items.join(some.select(*group).distinct(), group, "left_semi") if part.deep else items
        pairs = some.join(_candidates(some, among, group, item_key, int(part.d), sectors, slack), [*group, "_sector", "_depth"])
        if exclude is not None:
            pairs = pairs.join(excl, [*group, query_key, item_key], "left_anti")
        scored = pairs.withColumn("score", _score(F.col("q0"), F.col("q1"), F.col("v0"), F.col("v1"), score_type))
        ranked = _rank_top(scored, [*group, query_key], item_key, k_col, int(part.k))
        found.append(ranked.select(*group, query_key, "rank", item_key, "score"))
    return reduce(DataFrame.unionByName, found)


def _candidates(q: DataFrame, items: DataFrame, group: list[str], item_key: str, d_max: int, sectors: int, slack: float) -> DataFrame:
    """The items that may be among the best of a query, by group, sector and depth of the queries."""
    width = math.pi / 2 / sectors
    needed = q.select(*group, "_sector", "_depth").distinct()
    # Items with equal vectors tie for every query, so only the D first by key can be among the best D.
    alike = Window.partitionBy(*group, "v0", "v1").orderBy(item_key)
    distinct = items.withColumn("_copy", F.row_number().over(alike)).where(
        F.col("_copy") <= F.lit(d_max)
    )

    # Per-sector bounds of every item; sector -1 serves zero queries by item id.
    per_sector = distinct.withColumn(
        "_sector", F.explode(F.sequence(F.lit(-1), F.lit(sectors - 1)))
    )
    a = F.col("_sector").cast("double") * F.lit(width)
    b = a + F.lit(width)
    fa = F.col("v0") * F.cos(a) + F.col("v1") * F.sin(a)
    fb = F.col("v0") * F.cos(b) + F.col("v1") * F.sin(b)
    per_sector = per_sector.withColumn(
        "_lb", F.when(F.col("_sector") < 0, F.lit(0.0)).otherwise(F.least(fa, fb))
    )
    upper = F.when(F.col("_sector") < 0, F.lit(0.0)).otherwise(F.col("v0") * F.cos(a) + F.col("v1") * F.sin(b))
    by_bound = Window.partitionBy(*group, "_sector").orderBy(
        F.when(F.col("_sector") < 0, F.lit(0.0)).otherwise(F.col("_lb")).desc(), F.col(item_key).asc()
    )
    leaders = per_sector.withColumn("_pos", F.row_number().over(by_bound)).where(F.col("_pos") <= F.lit(d_max))
    thresholds = (
        leaders.join(needed, [*group, "_sector"])
        .where(F.col("_pos") <= F.col("_depth"))
        .groupBy(*group, "_sector", "_depth")
        .agg(F.min("_lb").alias("_L"), F.count(F.lit(1)).alias("_n"), F.max(F.col(item_key)).alias("_last_id"))
        .withColumn("_L", F.when(F.col("_n") >= F.col("_depth"), F.col("_L")))
        .withColumn("_last_id", F.when(F.col("_n") >= F.col("_depth"), F.col("_last_id")))
    )
    keep = (
        F.col("_L").isNull()
        | ((F.col("_sector") < 0) & (F.col(item_key) <= F.col("_last_id")))
        | (
            (F.col("_sector") >= 0)
            & (F.col("_ub") >= F.col("_L") - (F.abs(F.col("_L")) * F.lit(_MARGIN) + F.lit(slack)))
        )
    )
    # Items meet the few thresholds of their group before they are repeated for its sectors.
    wanted = thresholds.groupBy(*group).agg(F.collect_list(F.struct("_sector", "_depth", "_L", "_last_id")).alias("_t"))
    met = distinct.join(wanted.hint("merge"), group).select(*group, item_key, "v0", "v1", "_copy", F.inline("_t"))
    return met.withColumn("_ub", upper).where(keep & (F.col("_copy") <= F.col("_depth"))).select(
        *group, "_sector", "_depth", item_key, "v0", "v1"
    )
