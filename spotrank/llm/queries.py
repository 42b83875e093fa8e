"""The corpus operators applied to whole tables: jobs that take (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrank.llm import byte_bpe, decontaminate, filter_audit, language, line_dedup, packing, quality, sharding, simhash, substring_dedup, syncmers, tokens
from spotrank.llm.rows import in_training_fold
from spotrank.tables import read_table


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; learned from four fifths of the labelled ones."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(in_training_fold() & F.col("quality").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = quality.fit(documents.join(labels, "doc_id"))
    return quality.score(documents, model).select(
        "doc_id", (~in_training_fold()).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; learned from four fifths of them."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(documents.where(in_training_fold()))
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", (~in_training_fold()).alias("held_out"), "lang_pred", "score"
    )


def count_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return tokens.count_tokens(read_table(spark, base_dir, "documents"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens, with a checksum of their ids."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def find_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def deduplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the multi-line passages that earlier documents have."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage in every document, with its place and number of edits."""
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited text and of another document."""
    return syncmers.compare_with_edits(read_table(spark, base_dir, "documents"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document in one of 16 shards of equal numbers of documents, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"),
    )
    placed = sharding.balance(documents, F.col("same_text"), carry=("size", "text_crc32"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def remove_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without the 400-byte strings that occur elsewhere too."""
    found = substring_dedup.find_repeated_strings(read_table(spark, base_dir, "documents"))
    lengths = F.transform("removed", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at).cast("long"))
    return found.select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"), "kept_sha256",
    )


def audit_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove in each of their orders, for each language."""
    return filter_audit.audit(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, base_dir, "documents"), ranks_file)
    return encoded.withColumn("bytes", byte_bpe.decode(F.col("ids"), ranks_file)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
