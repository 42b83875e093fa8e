"""From raw documents to packed training sequences, one written table after another.

Each stage takes (spark, documents, folder of tables) and works on all that the stage before
it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrank.llm import decontaminate, language, line_dedup, packing, simhash
from spotrank.session import cut_lineage
from spotrank.tables import read_table

LEAST_SHARE = 0.5  # of probability that a document's language must have


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in a missing ``lang``."""
    found = docs.withColumn("_found", language.language_of(F.col("text"), language.train(docs), spark))
    kept = found.where((F.col("_found.lang") != language.UNDETERMINED) & (F.col("_found.score") >= LEAST_SHARE))
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of several lines out of all but the first document that has them."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle=4, distance=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, cut into sequences of 2,048."""
    return packing.pack(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each but the last is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
