"""Session helpers: where jobs keep their intermediate and output tables.

Jobs never pick a machine-local folder.  Everything they write lands under the
shared folder that the cluster names in ``spark.checkpoint.dir`` (the same one
``DataFrame.checkpoint`` uses), in a fresh sub-folder per run.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/spotrank/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "step") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and return the re-read table.

    Jobs of many steps call this once per step so their plans stay
    short and a lost executor only recomputes the last step.  Writing a table
    computes the plan once, where ``DataFrame.checkpoint`` runs it a second time
    to save it, and the columnar copy is what later steps scan.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"lineage/{name}")
    df.write.mode("overwrite").parquet(path)
    # The schema is known, so reading it back needs no footer-reading job.
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files and cached blocks of results that nothing refers to any more.

    It does so when the JVM collects them, which may otherwise be half an hour later.  What the last
    query used often goes at the next call only.
    """
    gc.collect()
    spark._jvm.System.gc()


def folder_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder of any store that Spark reads; none if it is missing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(path)] if store.exists(path) else []
