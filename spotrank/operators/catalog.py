"""Catalog operators: review statistics, display records, addresses and search indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrank.functions.text import normalize_text, tokens

CATALOG_COLUMNS = ["business_id", "name", "city", "state", "zip_code", "review_count", "rating"]


def review_stats(reviews: DataFrame) -> DataFrame:
    """(business_id, review_count, rating) from reviews with stars, one per review_id.

    Stars outside 1 to 5 count as given and the user does not matter.  The
    per-business sums are combined map-side, so a hot business costs one partial
    row per task.
    """
    return (
        reviews.where(F.col("stars").isNotNull())
        .select("review_id", "business_id", "stars")
        .distinct()
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("stars").cast("double").alias("rating"))
    )


def with_review_stats(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every catalog column plus review_count (0 without reviews) and rating (null without)."""
    return catalog.join(review_stats(reviews), "business_id", "left").withColumn(
        "review_count", F.coalesce(F.col("review_count"), F.lit(0)).cast("long")
    )


def business_catalog(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """The catalog search reads: one row per business with review_count and rating."""
    return with_review_stats(catalog, reviews).select(*CATALOG_COLUMNS)


def business_records(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """(business_id, record): the nested record the client displays."""
    stats = with_review_stats(catalog, reviews)
    record = F.struct(
        F.col("business_id").alias("id"),
        F.col("name"),
        F.col("image_url"),
        F.col("review_count"),
        F.col("rating").cast("float").alias("rating"),
        F.struct("address1", "city", "state", "zip_code").alias("location"),
    )
    return stats.select("business_id", record.alias("record"))


def _or_empty(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _untrimmed(c: str) -> Column:
    return F.col(c).rlike(r"^[\p{IsWhite_Space}]|[\p{IsWhite_Space}]$")


def full_address(catalog: DataFrame) -> DataFrame:
    """(business_id, full_address): street, 'city, state' and zip code on three lines.

    A null part prints as the empty string; the separators are always there.
    """
    text = F.concat(
        _or_empty("address1"), F.lit("\n"), _or_empty("city"), F.lit(", "), _or_empty("state"),
        F.lit("\n"), _or_empty("zip_code"),
    )
    return catalog.select("business_id", text.alias("full_address"))


def search_tokens(catalog: DataFrame) -> DataFrame:
    """(business_id, field, token): distinct lower-cased tokens of the name and categories."""
    name = catalog.select("business_id", F.lit("name").alias("field"), F.explode(tokens("name")).alias("token"))
    category = catalog.select(
        "business_id", F.lit("category").alias("field"), F.explode(tokens("categories")).alias("token")
    )
    return name.unionByName(category).distinct()


def location_keys(catalog: DataFrame) -> DataFrame:
    """(business_id, location_key): the location strings a business answers to in search.

    lower(city), lower(state), 'lower(city), lower(state)' and zip_code, values
    otherwise as stored; a key built from a null part is left out.
    """
    city, state = F.lower(F.col("city")), F.lower(F.col("state"))
    keys = F.array_compact(
        F.array(city, state, F.concat(city, F.lit(", "), state), F.col("zip_code"))
    )
    return catalog.select("business_id", F.explode(F.array_distinct(keys)).alias("location_key"))


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """(business_id, reject_reason) of businesses whose location fields are not trustworthy."""
    zip_ok = F.col("zip_code").rlike(r"^[0-9]{5}(-[0-9]{4})?\z")
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_coords = (
        lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180) | ((lat == 0) & (lon == 0))
    )
    reason = (
        F.when(_blank("city") | _blank("state"), F.lit("missing_location"))
        .when(_untrimmed("city") | _untrimmed("state"), F.lit("untrimmed_location"))
        .when(F.col("zip_code").isNull() | ~zip_ok, F.lit("bad_zip"))
        .when(bad_coords, F.lit("bad_coordinates"))
    )
    return catalog.select("business_id", reason.alias("reject_reason")).where(F.col("reject_reason").isNotNull())


def split_spellings(catalog: DataFrame, training: DataFrame) -> DataFrame:
    """(city, state, city_norm, state_norm, n_businesses, n_rows) of places spelt in several ways.

    A place is a city and state without surrounding white space and in lower case; n_rows are
    the training rows of one exact spelling, which has a model of its own.
    """
    spelt = catalog.where(F.col("city").isNotNull() & F.col("state").isNotNull()).groupBy("city", "state").agg(
        F.countDistinct("business_id").alias("n_businesses")
    )
    named = spelt.select(
        "city", "state", normalize_text("city").alias("city_norm"), normalize_text("state").alias("state_norm"), "n_businesses"
    )
    several = named.groupBy("city_norm", "state_norm").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = training.groupBy("city", "state").agg(F.count(F.lit(1)).alias("n_rows"))
    return named.join(several, ["city_norm", "state_norm"]).join(rows, ["city", "state"], "left").select(
        "city", "state", "city_norm", "state_norm", "n_businesses", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )
