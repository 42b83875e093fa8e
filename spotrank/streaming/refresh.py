"""Retrain affected locations and refresh users' lists as ratings are posted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spotrank.operators import ratings, recommend
from spotrank.operators.posts import accepted_ratings, parse_rating_posts, posts_as_training_input
from spotrank.plans.storage import rows_of
from spotrank.session import cut_lineage
from spotrank.streaming.batches import compact, latest_rows, newest_of_each, read_batches, trigger_options, write_batch
from spotrank.streaming.ratings import STORED_RATING

REFRESHED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("score", T.FloatType()),
])
LOCATION = ["city", "state"]


def refresh_recommendations(
    posts: DataFrame,
    training: DataFrame,
    catalog: DataFrame,
    user_locations: DataFrame,
    ratings_dir: str,
    recs_dir: str,
    checkpoint_dir: str,
    *,
    k: int = 10,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """For each micro-batch of posts: store the new ratings, then retrain and re-rank.

    1. Valid posts whose post_id is not stored yet are written under the batch,
       before anything is trained on them.
    2. Affected locations are the last known locations of this batch's posters
       and the locations of the businesses they rated.
    3. Those locations' models are refitted on their training rows plus all stored posts,
       and every poster so far whose last location is affected gets a new list.

    ``training`` holds the reviews' training rows as ``store_by_location`` stores them, so a batch
    reads only the affected locations' files.
    Each refreshed user's list replaces the older one as the newest batch
    for that user.  A replayed batch overwrites its own ratings and lists.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        compact(spark, ratings_dir, STORED_RATING, batch_id)
        compact(spark, recs_dir, REFRESHED, batch_id, newest_of_each("user_id"))
        earlier = read_batches(spark, ratings_dir, STORED_RATING).where(F.col("batch_id") < batch_id).drop("batch_id")
        new = accepted_ratings(parse_rating_posts(batch)).join(earlier.select("post_id"), "post_id", "left_anti")
        write_batch(new.select(*STORED_RATING.names), ratings_dir, batch_id)
        stored = read_batches(spark, ratings_dir, STORED_RATING).where(F.col("batch_id") <= batch_id).drop("batch_id")
        fresh = read_batches(spark, ratings_dir, STORED_RATING).where(F.col("batch_id") == batch_id).drop("batch_id")
        poster_locations = fresh.select("user_id").distinct().join(user_locations.select("user_id", *LOCATION), "user_id")
        rated_locations = fresh.select("business_id").distinct().join(ratings.catalog_locations(catalog), "business_id")
        affected = poster_locations.select(*LOCATION).unionByName(rated_locations.select(*LOCATION)).distinct()
        affected = cut_lineage(affected, "affected_locations")
        places = catalog.join(affected, LOCATION, "left_semi")
        posted = ratings.training_rows(posts_as_training_input(stored), places)
        training_rows = rows_of(training, affected).unionByName(posted)
        models = recommend.train_location_models(training_rows)
        users = (
            stored.select("user_id").distinct()
            .join(user_locations.select("user_id", *LOCATION), "user_id")
            .join(affected, LOCATION, "left_semi")
        )
        recs = recommend.recommend_users(users, models, k)
        write_batch(recs, recs_dir, batch_id)

    return (
        posts.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )


def current_recommendations(spark, recs_dir: str) -> DataFrame:
    """Each user's list from the latest batch that refreshed it."""
    return latest_rows(spark, recs_dir, REFRESHED, "user_id")
