"""Answer search forms as they arrive, reusing stored and earlier computed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spotrank.operators import search as se
from spotrank.streaming.batches import batch_path, read_batches, trigger_options, write_batch

COMPUTED_PAGE = T.StructType([
    T.StructField("search_key", T.StringType()),
    T.StructField("business_ids", T.ArrayType(T.StringType())),
])
ANSWER = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("search_key", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("source", T.StringType()),
])


def _page_rows(pages: DataFrame, source: str) -> DataFrame:
    return pages.select("search_key", F.posexplode("business_ids").alias("_pos", "business_id")).select(
        "search_key", (F.col("_pos") + 1).cast("int").alias("rank"), "business_id", F.lit(source).alias("source")
    )


def answer_search_forms(
    forms: DataFrame,
    stored_pages: DataFrame,
    rank_keys,
    pages_dir: str,
    answers_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Answer each micro-batch of forms and store every newly computed page once.

    stored_pages: (search_key, business_ids) of the latest usable stored page per
    key.  rank_keys: a function from keys (search_key, term_q, location_norm,
    sort_key) to ranked rows (search_key, rank, business_id, ...).  A key is
    answered from the stored page, else from a page computed by an earlier
    batch, else it is computed now and stored under this batch.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = se.keyed_forms(batch).persist()
        keys = keyed.select("search_key", *se.QUERY, "sort_key").distinct()
        earlier = read_batches(spark, pages_dir, COMPUTED_PAGE).where(F.col("batch_id") < batch_id).drop("batch_id")
        missing = keys.join(stored_pages.select("search_key"), "search_key", "left_anti").join(
            earlier.select("search_key"), "search_key", "left_anti"
        )
        ranked = rank_keys(missing)
        ids = ranked.groupBy("search_key").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "business_id"))), lambda x: x["business_id"]).alias("ids")
        )
        new_pages = missing.select("search_key").join(ids, "search_key", "left").select(
            "search_key", F.coalesce("ids", F.array().cast("array<string>")).alias("business_ids")
        )
        write_batch(new_pages, pages_dir, batch_id)
        computed = earlier.unionByName(spark.read.schema(COMPUTED_PAGE).parquet(batch_path(pages_dir, batch_id)))
        answers = _page_rows(stored_pages, "stored").unionByName(_page_rows(computed, "computed"))
        out = keyed.select("request_id", "search_key").join(answers, "search_key").select(*ANSWER.names)
        write_batch(out, answers_dir, batch_id)
        keyed.unpersist()

    return (
        forms.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )
