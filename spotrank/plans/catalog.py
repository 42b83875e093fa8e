"""Catalog jobs: the searchable catalog, display records, addresses and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrank import tables
from spotrank.operators import catalog as cat
from spotrank.operators import ratings, repair
from spotrank.plans.storage import store


def build_business_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every business with its review count and mean rating, stored as the catalog table."""
    built = cat.business_catalog(tables.catalog(spark, base_dir), tables.reviews(spark, base_dir))
    return store(built, spark, "business_catalog")


def business_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """(business_id, record): the nested record the client displays, with review count and rating."""
    return cat.business_records(tables.catalog(spark, base_dir), tables.reviews(spark, base_dir))


def full_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """(business_id, full_address): street, 'city, state' and zip code on three lines, nulls as ''."""
    return cat.full_address(tables.catalog(spark, base_dir))


def validate_business_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses whose location fields fail a check, stored in a quarantine table."""
    failing = cat.validate_catalog(tables.catalog(spark, base_dir))
    return store(failing, spark, "business_quarantine")


def business_by_id(spark: SparkSession, base_dir: str, business_id: str = "RSXbEcE10ny9NFIiNkyxNm") -> DataFrame:
    """(business_id, record) of one business; no row for an unknown id.  The default is an example."""
    mine = F.col("business_id") == business_id
    # Filtered first, so that only this business's reviews are counted.
    return cat.business_records(tables.catalog(spark, base_dir).where(mine), tables.reviews(spark, base_dir).where(mine))


def locations_split_by_spelling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of the places that the catalog spells in several ways, each with its own weaker model."""
    catalog = tables.catalog(spark, base_dir)
    return cat.split_spellings(catalog, ratings.training_rows(tables.reviews(spark, base_dir), catalog))


def repair_catalog_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every business's city and state, respelled or taken from the nearest business; stored as a table."""
    return store(repair.repair_locations(tables.catalog(spark, base_dir)), spark, "repaired_locations")
