"""CSV files delivered as zip archives, loaded in parallel across their members.

An archive's directory says where each member begins, so members can be read apart: Spark
lists the folder, one small pass reads the archives' directories, and the members are dealt to
tasks.  ``mapInPandas`` opens each archive where it lies, unzips one member as a stream and
parses its CSV records in bounded chunks.  No archive is held in memory,
so any size works.  The text columns are then cast to the table schema by Spark and
written once as Parquet.  Archives may lie in any store that ``pyarrow.fs`` can open:
a mounted folder, HDFS, S3 or GCS.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotrank.session import cut_lineage
from spotrank.sources.csv import typed

CHUNK_ROWS = 20_000
MOST_TASKS = 10_000
EMPTY_ARCHIVE = 22  # bytes of an archive without members


def file_system(path: str) -> tuple[FileSystem, str]:
    """The store that holds a path as Spark writes it, and the path within it."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(path, member) for every file in every archive, by its number in the archive's directory."""
    for batch in batches:
        for path in batch["path"]:
            store, inner = file_system(path)
            with store.open_input_file(inner) as file, zipfile.ZipFile(file) as archive:
                numbers = [i for i, member in enumerate(archive.infolist()) if not member.is_dir()]
            yield pd.DataFrame({"path": [path] * len(numbers), "member": numbers})


def _records(path: str, number: int, n_cols: int) -> Iterator[list]:
    """CSV records of one member after its header line; an empty member yields nothing."""
    store, inner = file_system(path)
    with store.open_input_file(inner) as file, zipfile.ZipFile(file) as archive:
        member = archive.infolist()[number]
        with archive.open(member) as raw:
            text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
            # QUOTE_NOTNULL reads an empty unquoted field as None, a quoted "" as "".
            reader = csv.reader(text, quoting=csv.QUOTE_NOTNULL, doublequote=True, strict=True)
            next(reader, None)
            for record in reader:
                if len(record) != n_cols:
                    raise ValueError(f"{member.filename}: expected {n_cols} fields, got {len(record)}")
                yield record


def _decode(names: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, number in zip(batch["path"], batch["member"]):
                records = _records(path, number, len(names))
                while chunk := list(islice(records, CHUNK_ROWS)):
                    yield pd.DataFrame(chunk, columns=names, dtype=object)

    return run


def read_zipped_csv(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.zip") -> DataFrame:
    """Rows of every CSV member of every archive in ``folder``, typed by ``schema``."""
    names = schema.names
    # Ship this module's code with the tasks so executors need not install the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
    archives = files.where(F.col("length") != EMPTY_ARCHIVE).select("path")
    members = cut_lineage(archives.mapInPandas(_members, "path string, member int"), "zip_members")
    tasks = max(1, min(members.count(), MOST_TASKS))
    return typed(members.repartition(tasks, "path", "member").mapInPandas(_decode(names), text_schema), schema)
