"""Review-table jobs: cleaning, validation, joins and rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrank import tables
from spotrank.operators import ratings
from spotrank.operators.sketches import approx_star_quantiles
from spotrank.plans.storage import store, write_table

FEATURED_CITY = "Ashgrove"
FEATURED_STATE = "QA"


def dedup_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per review_id, stored as the deduplicated review table."""
    return store(ratings.dedup_reviews(tables.reviews(spark, base_dir)), spark, "reviews_dedup")


def validate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reject reason of every review row; valid rows go to a clean table, the rest to quarantine."""
    checked = ratings.validate_reviews(tables.reviews(spark, base_dir), tables.catalog(spark, base_dir))
    path = write_table(checked, spark, "review_validation", partition_by=[])
    stored = spark.read.schema(checked.schema).parquet(path)
    write_table(stored.where(F.col("reject_reason").isNull()).drop("reject_reason"), spark, "reviews_clean")
    write_table(stored.where(F.col("reject_reason").isNotNull()), spark, "reviews_quarantine")
    return stored.select("review_id", "user_id", "business_id", "reject_reason")


def orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """(business_id, n_rows, n_reviews): review business ids the catalog does not know."""
    return ratings.orphan_reviews(tables.reviews(spark, base_dir), tables.catalog(spark, base_dir))


def reviews_with_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review of a catalog business with the business's city and state."""
    return ratings.join_reviews_businesses(tables.reviews(spark, base_dir), tables.catalog(spark, base_dir))


def location_reviews(
    spark: SparkSession, base_dir: str, city: str = FEATURED_CITY, state: str = FEATURED_STATE
) -> DataFrame:
    """(user_id, business_id, stars) of reviews of businesses in one exact city and state."""
    return ratings.location_reviews(tables.reviews(spark, base_dir), tables.catalog(spark, base_dir), city, state)


def repeated_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user_id, business_id, n_ratings, mean_stars) of pairs rated under two or more review ids."""
    return ratings.repeated_ratings(tables.reviews(spark, base_dir))


def approx_star_quantiles_by_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """(business_id, p50, p90): estimated median and 90th percentile stars per business."""
    return approx_star_quantiles(tables.reviews(spark, base_dir))
