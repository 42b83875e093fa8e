"""Streaming jobs over posted ratings: ingest, running totals and hourly volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spotrank.operators.posts import parse_rating_posts
from spotrank.streaming.batches import compact, read_batches, sums_of_each, summed_rows, trigger_options, write_batch

STORED_RATING = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
])
QUARANTINED_POST = T.StructType([*STORED_RATING.fields, T.StructField("reject_reason", T.StringType())])
TOTALS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("sum_stars", T.LongType()),
])
HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("n_accepted", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
])


def _counts_sink(counts_dir: str, schema: T.StructType, key: str, *counts: Column):
    """foreachBatch sink that stores what each batch's new posts add to the counts by ``key``.

    The posts come de-duplicated and a replayed batch overwrites its own folder, so the stored
    rows always sum to the counts so far.  Only the de-duplication needs stream state.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        compact(batch.sparkSession, counts_dir, schema, batch_id, sums_of_each(key))
        # Streams don't merge small partitions by themselves, and counts are few.
        cores = batch.sparkSession.sparkContext.defaultParallelism
        write_batch(batch.groupBy(key).agg(*counts).coalesce(cores), counts_dir, batch_id)

    return sink


def distinct_posts(parsed: DataFrame) -> DataFrame:
    """Drop redelivered posts in a stream.

    Every post_id ever seen is remembered, so no late copy is counted twice and no late post
    is cut off; the state grows with the number of posts.
    """
    return parsed.dropDuplicates(["post_id"])


def ingest_rating_posts(
    posts: DataFrame,
    store_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append valid posted ratings to the rating store and bad posts to a quarantine.

    A redelivered post_id is dropped by the stream's de-duplication state, late
    posts are kept (there is no lateness cut-off), and each micro-batch
    overwrites its own folder, so restarts neither lose nor duplicate rows.
    """
    parsed = distinct_posts(parse_rating_posts(posts))

    def sink(batch: DataFrame, batch_id: int) -> None:
        compact(batch.sparkSession, store_dir, STORED_RATING, batch_id)
        batch.persist()
        write_batch(batch.where(F.col("reject_reason").isNull()).select(*STORED_RATING.names), store_dir, batch_id)
        write_batch(batch.where(F.col("reject_reason").isNotNull()).select(*QUARANTINED_POST.names), quarantine_dir, batch_id)
        batch.unpersist()

    return (
        parsed.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )


def stored_ratings(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_batches(spark, store_dir, STORED_RATING).drop("batch_id")


def business_rating_totals(
    posts: DataFrame, out_dir: str, checkpoint_dir: str, *, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Running count and star sum of accepted posts per business.

    Each post_id counts once however often it is delivered; each batch stores
    only what it adds to the businesses it changed.
    """
    accepted = parse_rating_posts(posts).where(F.col("reject_reason").isNull())
    accepted = accepted.select("post_id", "business_id", "stars").dropDuplicates(["post_id"])
    counts = F.count(F.lit(1)).alias("n_ratings"), F.sum("stars").cast("long").alias("sum_stars")
    return (
        accepted.writeStream.foreachBatch(_counts_sink(out_dir, TOTALS, "business_id", *counts))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """(business_id, n_ratings, mean_stars) as of the last batch."""
    totals = summed_rows(spark, out_dir, TOTALS, "business_id")
    return totals.select(
        "business_id", "n_ratings", (F.col("sum_stars").cast("double") / F.col("n_ratings")).alias("mean_stars")
    )


def hourly_rating_volume(
    posts: DataFrame, out_dir: str, checkpoint_dir: str, *, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Accepted and rejected posts per UTC hour of arrival, late posts included."""
    parsed = parse_rating_posts(posts).dropDuplicates(["post_id"])
    valid = F.col("reject_reason").isNull()
    hourly = parsed.select(F.window("received_at", "1 hour")["start"].alias("window_start"), valid.alias("valid"))
    counts = F.count_if("valid").alias("n_accepted"), F.count_if(~F.col("valid")).alias("n_rejected")
    return (
        hourly.writeStream.foreachBatch(_counts_sink(out_dir, HOURLY, "window_start", *counts))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )


def current_hourly_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    return summed_rows(spark, out_dir, HOURLY, "window_start")
