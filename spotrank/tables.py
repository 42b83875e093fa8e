"""Readers for the service's stored tables (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "business_catalog",
    "review_log",
    "rating_posts",
    "location_fixes",
    "search_forms",
    "search_pages",
    "rec_requests",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "business_catalog")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_log")


def rating_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_posts")


def location_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "location_fixes")


def search_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_forms")


def search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_pages")


def rec_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rec_requests")
