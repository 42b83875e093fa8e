"""Writing job outputs to the shared folder and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrank.session import run_folder

LOCATION_PARTITION = "location_part"


def location_partition(city: Column | str = "city", state: Column | str = "state") -> Column:
    """Directory-safe partition value for a location.

    City and state may hold spaces, any case, Unicode or the empty string, which
    do not survive as directory names; a hash of both does, and readers filter on
    the same expression to prune to one location.
    """
    c = F.col(city) if isinstance(city, str) else city
    s = F.col(state) if isinstance(state, str) else state
    return F.lower(F.hex(F.xxhash64(c, s)))


def write_table(
    df: DataFrame,
    spark: SparkSession,
    job: str,
    *,
    partition_by: Sequence[str] = (),
    by_location: bool = False,
) -> str:
    """Write ``df`` as Parquet into a new folder for ``job``; returns the folder."""
    path = run_folder(spark, job)
    out = df
    parts = list(partition_by)
    if by_location:
        out = out.withColumn(LOCATION_PARTITION, location_partition())
        # Range partitioning keeps small locations whole in one task (one file each)
        # and splits a busy location over as many tasks as its size needs.
        out = out.repartitionByRange(F.col(LOCATION_PARTITION), F.xxhash64(*df.columns))
        parts = [LOCATION_PARTITION, *parts]
    writer = out.write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path


def store(
    df: DataFrame,
    spark: SparkSession,
    job: str,
    *,
    partition_by: Sequence[str] = (),
    by_location: bool = False,
) -> DataFrame:
    """Write ``df`` for ``job`` and return the stored copy with the same columns."""
    path = write_table(df, spark, job, partition_by=partition_by, by_location=by_location)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def store_by_location(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` partitioned by location; the stored copy keeps the partition column for ``rows_of``."""
    path = write_table(df, spark, job, by_location=True)
    return spark.read.schema(df.schema.add(LOCATION_PARTITION, "string")).parquet(path)


def rows_of(stored: DataFrame, locations: DataFrame) -> DataFrame:
    """The rows of some (city, state) locations; only those locations' files are read."""
    parts = locations.select(location_partition()).distinct().collect()  # at most one short string a location
    there = stored.where(F.col(LOCATION_PARTITION).isin([part[0] for part in parts])).drop(LOCATION_PARTITION)
    return there.join(locations.select("city", "state").distinct(), ["city", "state"], "left_semi")
