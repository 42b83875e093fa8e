"""Streaming jobs run over the stored tables: each stream reads its table in file
order, runs until the data available now is processed, and returns the final
result the sink holds.  On a live system the same functions run with a
processing-time trigger against a growing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spotrank import schemas, tables
from spotrank.operators import geo, pages, ratings
from spotrank.plans.search import SearchIndex
from spotrank.plans.storage import store_by_location
from spotrank.session import cut_lineage, run_folder
from spotrank.streaming import locations as loc_stream
from spotrank.streaming import ratings as rating_stream
from spotrank.streaming import refresh as refresh_stream
from spotrank.streaming import search as search_stream
from spotrank.streaming.batches import read_batches, run_to_end, table_stream


BATCH_BYTES = 256 << 20  # of stored files that one micro-batch takes


def _stream(spark: SparkSession, base_dir: str, table: str, schema: StructType) -> DataFrame:
    return table_stream(spark, base_dir, f"{table}.parquet", schema, bytes_per_trigger=BATCH_BYTES)


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stream(spark, base_dir, "rating_posts", schemas.RATING_POST)


def ingest_rating_posts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the posts into the rating store; returns the stored ratings."""
    root = run_folder(spark, "rating_ingest")
    query = rating_stream.ingest_rating_posts(
        _posts(spark, base_dir), f"{root}/ratings", f"{root}/quarantine", f"{root}/checkpoint"
    )
    run_to_end(query)
    return rating_stream.stored_ratings(spark, f"{root}/ratings")


def stream_business_rating_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the posts into running per-business totals; returns the final totals."""
    root = run_folder(spark, "rating_totals")
    run_to_end(rating_stream.business_rating_totals(_posts(spark, base_dir), f"{root}/totals", f"{root}/checkpoint"))
    return rating_stream.current_totals(spark, f"{root}/totals")


def stream_hourly_rating_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the posts into hourly accepted and rejected counts; returns the final counts."""
    root = run_folder(spark, "hourly_rating_volume")
    run_to_end(rating_stream.hourly_rating_volume(_posts(spark, base_dir), f"{root}/hourly", f"{root}/checkpoint"))
    return rating_stream.current_hourly_volume(spark, f"{root}/hourly")


def stream_latest_user_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the fixes into the user location table; returns the final table."""
    root = run_folder(spark, "user_location_stream")
    fixes = _stream(spark, base_dir, "location_fixes", schemas.LOCATION_FIX)
    query = loc_stream.latest_user_locations(
        fixes, tables.catalog(spark, base_dir), f"{root}/state", f"{root}/checkpoint"
    )
    run_to_end(query)
    return loc_stream.current_user_locations(spark, f"{root}/state")


def stream_answer_search_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the forms, answering each from stored or computed pages; returns all answers."""
    root = run_folder(spark, "search_form_stream")
    index = SearchIndex(spark, base_dir).materialize()
    stored = cut_lineage(
        pages.latest_usable_pages(tables.search_pages(spark, base_dir)).select("search_key", "business_ids"),
        "stored_pages",
    )
    forms = _stream(spark, base_dir, "search_forms", schemas.SEARCH_FORM)
    query = search_stream.answer_search_forms(
        forms, stored, index.ranked_keys, f"{root}/pages", f"{root}/answers", f"{root}/checkpoint"
    )
    run_to_end(query)
    return read_batches(spark, f"{root}/answers", search_stream.ANSWER).drop("batch_id")


def refresh_recommendations_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the posts, refreshing affected users' lists; returns each user's latest list."""
    root = run_folder(spark, "recommendation_refresh")
    catalog = tables.catalog(spark, base_dir)
    user_locations = cut_lineage(
        geo.latest_location(geo.resolve_fixes(tables.location_fixes(spark, base_dir), catalog)), "user_locations"
    )
    training = store_by_location(ratings.training_rows(tables.reviews(spark, base_dir), catalog), spark, "training_by_location")
    query = refresh_stream.refresh_recommendations(
        _posts(spark, base_dir), training, catalog, user_locations,
        f"{root}/ratings", f"{root}/recommendations", f"{root}/checkpoint",
    )
    run_to_end(query)
    return refresh_stream.current_recommendations(spark, f"{root}/recommendations")
