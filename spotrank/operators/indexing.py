"""Dense per-location id indexes (0 = most active), as the factorisation needs.

A per-group ``row_number`` window would sort a whole location in one task, and
one location may hold a large share of all users.  ``dense_index`` instead
range-partitions the rows over the whole cluster, numbers them inside each
partition and adds per-(partition, group) offsets, the way ``zipWithIndex``
numbers an RDD.  The offsets table has at most one row per partition and
group boundary, so it stays small however large one location grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrank.session import cut_lineage

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def dense_index(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], index_col: str
) -> DataFrame:
    """Add ``index_col``: the 0-based position (a long) of each row within its group by ``order``.

    ``order`` must be a total order inside each group (end it with a unique key).
    """
    group = [F.col(c) for c in group_cols]
    ordered = (
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    # Pin the row ids: a recomputed range partitioning must not renumber rows.
    ordered = cut_lineage(ordered)
    pid = F.shiftright(F.col("_rid"), _PARTITION_SHIFT)
    spans = ordered.groupBy(pid.alias("_pid"), *group).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ordered.withColumn("_pid", pid)
        .join(spans.select("_pid", *group_cols, "_first", "_offset"), ["_pid", *group_cols])
        .withColumn(index_col, (F.col("_rid") - F.col("_first") + F.col("_offset")))
        .drop("_rid", "_pid", "_first", "_offset")
    )


def index_users(training: DataFrame) -> DataFrame:
    """(city, state, user_id, user_index, n_ratings): most training rows first, ties by id."""
    counts = training.groupBy("city", "state", "user_id").agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    return dense_index(
        counts, ["city", "state"], [F.col("n_ratings").desc(), F.col("user_id").asc()], "user_index"
    ).select("city", "state", "user_id", F.col("user_index").cast("int"), "n_ratings")


def index_businesses(training: DataFrame) -> DataFrame:
    """(city, state, business_id, business_index, n_ratings), most reviewed first."""
    counts = training.groupBy("city", "state", "business_id").agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    return dense_index(
        counts,
        ["city", "state"],
        [F.col("n_ratings").desc(), F.col("business_id").asc()],
        "business_index",
    ).select("city", "state", "business_id", F.col("business_index").cast("int"), "n_ratings")


def rating_matrix(training: DataFrame, users: DataFrame, businesses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Coordinate form of each location's rating matrix: (city, state, user_index, business_index, stars, carry)."""
    return (
        training.select("city", "state", "user_id", "business_id", "stars", *carry)
        .join(users.select("city", "state", "user_id", "user_index"), ["city", "state", "user_id"])
        .join(
            businesses.select("city", "state", "business_id", "business_index"),
            ["city", "state", "business_id"],
        )
        .select("city", "state", "user_index", "business_index", F.col("stars").cast("double").alias("stars"), *carry)
    )


def id_dictionaries(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Both id <-> index tables in one: (kind, city, state, id, index)."""
    u = users.select(F.lit("user").alias("kind"), "city", "state", F.col("user_id").alias("id"), F.col("user_index").alias("index"))
    b = businesses.select(
        F.lit("business").alias("kind"), "city", "state", F.col("business_id").alias("id"), F.col("business_index").alias("index")
    )
    return u.unionByName(b)


def lookup_user_index(users: DataFrame, wanted: DataFrame) -> DataFrame:
    """Index rows of the wanted (city, state, user_id) rows, by a semi-join (no driver round trip)."""
    return users.join(wanted.select("city", "state", "user_id").distinct(), ["city", "state", "user_id"], "left_semi")


def decode_business_ids(recs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Replace business_index by business_id in per-location results (city, state, business_index, ...)."""
    return recs.join(
        businesses.select("city", "state", "business_index", "business_id"), ["city", "state", "business_index"]
    ).drop("business_index")


def index_users_and_businesses(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both per-location indexes from one pass: (users, businesses) as ``index_users``
    and ``index_businesses`` return them."""
    def counts(id_col: str, kind: str) -> DataFrame:
        return training.groupBy("city", "state", id_col).agg(F.count(F.lit(1)).alias("n_ratings")).select(
            F.lit(kind).alias("kind"), "city", "state", F.col(id_col).alias("id"), "n_ratings"
        )

    both = dense_index(
        counts("user_id", "user").unionByName(counts("business_id", "business")),
        ["kind", "city", "state"],
        [F.col("n_ratings").desc(), F.col("id").asc()],
        "index",
    )
    users = both.where(F.col("kind") == "user").select(
        "city", "state", F.col("id").alias("user_id"), F.col("index").cast("int").alias("user_index"), "n_ratings"
    )
    businesses = both.where(F.col("kind") == "business").select(
        "city", "state", F.col("id").alias("business_id"), F.col("index").cast("int").alias("business_index"), "n_ratings"
    )
    return users, businesses
