"""Review-table operators: cleaning, validation, the location join and training rows.

A location is an exact (city, state) pair of the catalog: case, spaces and
accents all matter, and a null city or state is no location.  The training rows
of a location are the reviews with a user and stars whose business lies there;
copies of one review_id count once, while re-ratings under new ids all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCATION = ["city", "state"]


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; rows sharing a review_id are copies of one review.

    Because copies are equal in every column, de-duplicating the projected
    columns is a hash aggregation that combines copies map-side, rather than a
    sort of the whole table by review_id.
    """
    return reviews.distinct()


def catalog_locations(catalog: DataFrame) -> DataFrame:
    """(business_id, city, state) of catalog businesses that have a location."""
    return catalog.select("business_id", "city", "state").where(
        F.col("city").isNotNull() & F.col("state").isNotNull()
    )


def join_reviews_businesses(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner equi-join that gives each review its business's city and state.

    Only the id, city and state come from the catalog; reviews of businesses the
    catalog does not know drop out.  Repeated review rows stay repeated.
    """
    return reviews.select("review_id", "user_id", "business_id", "stars").join(
        catalog.select("business_id", "city", "state"), "business_id", "inner"
    ).select("review_id", "user_id", "business_id", "stars", "city", "state")


def filter_location(df: DataFrame, city: str, state: str) -> DataFrame:
    """Exact, case-sensitive match on both city and state."""
    return df.where((F.col("city") == F.lit(city)) & (F.col("state") == F.lit(state)))


def location_reviews(reviews: DataFrame, catalog: DataFrame, city: str, state: str) -> DataFrame:
    """(user_id, business_id, stars) of reviews whose business lies in one exact location.

    The location filter is applied to the catalog before the join, so Parquet
    pushdown prunes the catalog scan and only one location's ids are shuffled.
    """
    places = filter_location(catalog.select("business_id", "city", "state"), city, state)
    return reviews.select("user_id", "business_id", "stars").join(
        places.select("business_id"), "business_id", "inner"
    ).select("user_id", "business_id", "stars")


def training_rows(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Training rows of every location: (city, state, review_id, user_id, business_id, stars)."""
    usable = reviews.where(F.col("user_id").isNotNull() & F.col("stars").isNotNull()).select(
        "review_id", "user_id", "business_id", "stars"
    )
    return (
        dedup_reviews(usable)
        .join(catalog_locations(catalog), "business_id", "inner")
        .select("city", "state", "review_id", "user_id", "business_id", "stars")
    )


def location_activity(training: DataFrame) -> DataFrame:
    """Per location: reviews, distinct users and businesses, and mean stars."""
    return training.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("business_id").alias("n_businesses"),
        F.avg("stars").cast("double").alias("mean_stars"),
    )


def approx_distinct_reviewers(training: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per location (bounded memory per group)."""
    return training.groupBy(*LOCATION).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users_approx")
    )


def repeated_ratings(reviews: DataFrame) -> DataFrame:
    """(user, business) pairs rated under two or more review_ids, with count and mean."""
    usable = dedup_reviews(
        reviews.where(F.col("user_id").isNotNull() & F.col("stars").isNotNull()).select(
            "review_id", "user_id", "business_id", "stars"
        )
    )
    return (
        usable.groupBy("user_id", "business_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").cast("double").alias("mean_stars"))
        .where(F.col("n_ratings") >= 2)
    )


def orphan_reviews(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Review business ids the catalog lacks, with row and distinct review counts."""
    return (
        reviews.select("business_id", "review_id")
        .join(catalog.select("business_id"), "business_id", "left_anti")
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("review_id").alias("n_reviews"))
    )


def review_reject_reason(stars: Column, user_id: Column, known_business: Column) -> Column:
    """First reason a review row cannot train a model, or null when it can."""
    return (
        F.when(user_id.isNull(), F.lit("null_user"))
        .when(stars.isNull(), F.lit("null_stars"))
        .when((stars < 1) | (stars > 5), F.lit("stars_out_of_range"))
        .when(~known_business, F.lit("unknown_business"))
    )


def validate_reviews(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every review row with the first reason it is unusable (null when valid).

    The catalog membership test is a left join against the distinct catalog ids,
    so a skewed business id never meets more than one catalog row.
    """
    known = catalog.select("business_id").distinct().withColumn("_known", F.lit(True))
    joined = reviews.join(known, "business_id", "left")
    reason = review_reject_reason(
        F.col("stars"), F.col("user_id"), F.coalesce(F.col("_known"), F.lit(False))
    )
    return joined.select(
        *[c for c in reviews.columns], reason.alias("reject_reason")
    )


def append_ratings(reviews: DataFrame, accepted_posts: DataFrame) -> DataFrame:
    """Plain UNION ALL of the review table and accepted posted ratings, matched by name.

    A post that re-rates a business adds a row; nothing is replaced.
    """
    old = reviews.select(
        F.lit("review").alias("source"),
        F.col("review_id").alias("source_id"),
        "user_id",
        "business_id",
        "stars",
    )
    new = accepted_posts.select(
        F.lit("post").alias("source"),
        F.col("post_id").cast("string").alias("source_id"),
        "user_id",
        "business_id",
        F.col("stars").cast("int").alias("stars"),
    )
    return old.unionByName(new)


def project_ratings(df: DataFrame, by: str = "id") -> DataFrame:
    """The (user, business, stars) triple, by string ids or by per-location indexes."""
    if by == "id":
        return df.select("user_id", "business_id", "stars")
    if by == "index":
        return df.select("user_index", "business_index", "stars")
    raise ValueError("by must be 'id' or 'index'")


def exclude_rated(candidates: DataFrame, training: DataFrame) -> DataFrame:
    """Candidates (city, state, user_id, business_id, ...) minus businesses the user rated there."""
    rated = training.select("city", "state", "user_id", "business_id").distinct()
    return candidates.join(rated, ["city", "state", "user_id", "business_id"], "left_anti")
