"""Micro-batch sinks and readers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spotrank.session import folder_entries


def table_stream(
    spark: SparkSession, folder: str, file_glob: str, schema: T.StructType, files_per_trigger: int = 1, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet tables named by ``file_glob`` in ``folder``, oldest file first, under a fixed schema.

    A micro-batch takes ``files_per_trigger`` files, or with ``bytes_per_trigger`` as many as hold
    so many bytes, at least one.  Every batch has a fixed cost, so a backlog of many small files
    should be taken by bytes.

    A table may be one file or a folder of files.  The source lists both only for a path with a
    pattern, so a plain name gets one that matches nothing else.
    """
    pattern = file_glob if any(c in file_glob for c in "*?[{") else f"{file_glob[:-1]}[{file_glob[-1]}]"
    limit = ("maxFilesPerTrigger", files_per_trigger) if bytes_per_trigger is None else ("maxBytesPerTrigger", bytes_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(f"{folder.rstrip('/')}/{pattern}")


COMPACT_EVERY = 50  # batches


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def _numbers(names: list[str], prefix: str) -> list[int]:
    return sorted(int(name.removeprefix(prefix)) for name in names if name.startswith(prefix))


def stored_parts(spark: SparkSession, root: str) -> tuple[int | None, list[int]]:
    """The last batch that the newest whole snapshot covers, and the batches after it."""
    snapshots = f"{root}/_snapshots"
    whole = [n for n in _numbers(folder_entries(spark, snapshots), "upto=") if "_SUCCESS" in folder_entries(spark, f"{snapshots}/upto={n}")]
    upto = whole[-1] if whole else None
    return upto, [n for n in _numbers(folder_entries(spark, root), "batch_id=") if upto is None or n > upto]


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written under ``root`` with their ``batch_id``; none yet gives no rows.

    Reads the newest snapshot and the batches after it, however many batches there were.
    """
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    upto, newer = stored_parts(spark, root)
    parts = [] if upto is None else [spark.read.schema(full).parquet(f"{root}/_snapshots/upto={upto}")]
    if newer:
        paths = [batch_path(root, n) for n in newer]
        parts.append(spark.read.schema(full).option("basePath", root).parquet(*paths))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], full)


def newest_of_each(key: str) -> Callable[[DataFrame], DataFrame]:
    """Keep each key's rows of its newest batch."""

    def newest(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
        return rows.join(last, [key, "batch_id"], "left_semi")

    return newest


def sums_of_each(key: str) -> Callable[[DataFrame], DataFrame]:
    """Add up each key's rows, as one row of its newest batch."""

    def summed(rows: DataFrame) -> DataFrame:
        counts = [c for c in rows.columns if c not in (key, "batch_id")]
        return rows.groupBy(key).agg(*[F.sum(c).alias(c) for c in counts], F.max("batch_id").alias("batch_id"))

    return summed


def compact(
    spark: SparkSession, root: str, schema: T.StructType, batch_id: int, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> None:
    """Every 50th batch, write all rows of the earlier batches as one snapshot.

    Called before a batch writes anything.  By then the earlier batches are committed and never
    replayed, so the snapshot stays true.  Readers ignore it until it is whole, and nothing is
    removed: a crash at any point loses and repeats no row.  ``keep`` drops rows that readers no
    longer need.  Batches that a snapshot covers may be deleted by a retention policy.
    """
    if batch_id % COMPACT_EVERY or not batch_id or stored_parts(spark, root)[0] == batch_id - 1:
        return
    earlier = keep(read_batches(spark, root, schema).where(F.col("batch_id") < batch_id))
    earlier.select(*schema.names, "batch_id").write.mode("overwrite").parquet(f"{root}/_snapshots/upto={batch_id - 1}")


def latest_rows(spark: SparkSession, root: str, schema: T.StructType, key: str) -> DataFrame:
    """The table that update batches under ``root`` amount to: for each key, the rows of its newest batch.

    Batches are only ever added, so a job that dies halfway loses nothing, and its replay
    overwrites its own batch alone.
    """
    return newest_of_each(key)(read_batches(spark, root, schema)).drop("batch_id")


def summed_rows(spark: SparkSession, root: str, schema: T.StructType, key: str) -> DataFrame:
    """For each key, the sums over all batches under ``root`` of what each batch added."""
    return sums_of_each(key)(read_batches(spark, root, schema)).drop("batch_id")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def trigger_options(available_now: bool, processing_time: str | None) -> dict:
    if available_now:
        return {"availableNow": True}
    return {"processingTime": processing_time or "10 seconds"}
