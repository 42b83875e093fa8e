"""Search jobs over the stored forms, page store, catalog and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotrank import tables
from spotrank.operators import catalog as cat
from spotrank.operators import pages as pg
from spotrank.operators import search as se
from spotrank.operators import search_heads
from spotrank.plans.storage import store, write_table
from spotrank.session import cut_lineage, run_folder
from spotrank.sources.pages import page_summary, read_pages_json, write_pages_json

QUERY = se.QUERY
TOP_TERMS = 5
FREQUENT_SHARE = 0.01


class SearchIndex:
    """The catalog's search indexes and review statistics for one job (lazy until ``materialize``)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        catalog = tables.catalog(spark, base_dir)
        reviews = tables.reviews(spark, base_dir)
        self.catalog = catalog
        self.tokens = cat.search_tokens(catalog)
        self.location_keys = cat.location_keys(catalog)
        self.stats = cat.review_stats(reviews)
        self.catalog_with_stats = cat.with_review_stats(catalog, reviews)

    def materialize(self) -> "SearchIndex":
        """Write the indexes once, for jobs that query them many times (streams)."""
        self.tokens = cut_lineage(self.tokens, "search_tokens")
        self.location_keys = cut_lineage(self.location_keys, "location_keys")
        self.stats = cut_lineage(self.stats, "review_stats")
        self.catalog_with_stats = cut_lineage(self.catalog_with_stats, "catalog_with_stats")
        return self

    def match(self, queries: DataFrame) -> DataFrame:
        return se.match_queries(queries, self.tokens, self.location_keys)

    def ranked_keys(self, keys: DataFrame) -> DataFrame:
        return se.ranked_pages_for_keys(keys, self.tokens, self.location_keys, self.stats)


def normalize_search_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request_id, term_norm, location_norm): trimmed of all white space and lower-cased."""
    return se.normalize_forms(tables.search_forms(spark, base_dir))


def resolve_sort_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sort key per form; forms with an unknown label are also stored as rejected."""
    resolved = se.resolve_sort_options(tables.search_forms(spark, base_dir))
    rejected = resolved.where(F.col("sort_key").isNull()).select(
        "request_id", F.lit("unknown_sort_label").alias("reject_reason")
    )
    write_table(rejected, spark, "rejected_search_forms")
    return resolved


def search_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request_id, search_key) of every form with an offered sort label."""
    return se.search_keys(tables.search_forms(spark, base_dir))


def business_search_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """(business_id, field, token): the search token index of names and categories."""
    return cat.search_tokens(tables.catalog(spark, base_dir))


def business_location_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(business_id, location_key): the location strings each business answers to."""
    return cat.location_keys(tables.catalog(spark, base_dir))


def match_search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request_id, business_id, relevance) for every form's matching businesses."""
    catalog = tables.catalog(spark, base_dir)
    return se.match_forms(tables.search_forms(spark, base_dir), cat.search_tokens(catalog), cat.location_keys(catalog))


def _forms_ranked(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    index = SearchIndex(spark, base_dir)
    forms = se.normalize_forms(tables.search_forms(spark, base_dir)).withColumn(
        "term_q", F.coalesce("term_norm", F.lit(""))
    )
    ranked = search_heads.best_matches(forms, index.tokens, index.location_keys, index.stats, key)
    return forms.select("request_id", *QUERY).join(ranked, QUERY)


def search_top_best_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each form's twenty best matches by relevance, then review count, then id."""
    return _forms_ranked(spark, base_dir, "best_match").select(
        "request_id", "rank", "business_id", "relevance", "review_count"
    )


def search_top_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each form's twenty best matches by mean rating (unrated last), then review count, then id."""
    return _forms_ranked(spark, base_dir, "rating").select(
        "request_id", "rank", "business_id", F.col("rating").cast("double").alias("rating"), "review_count"
    )


def search_top_review_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each form's twenty best matches by review count, then id."""
    return _forms_ranked(spark, base_dir, "review_count").select(
        "request_id", "rank", "business_id", "review_count"
    )


def zero_result_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """(term_norm, location_norm) pairs of valid forms that match no business, with form counts."""
    index = SearchIndex(spark, base_dir)
    forms = se.keyed_forms(tables.search_forms(spark, base_dir)).select(
        "request_id", "term_q", F.coalesce("location_norm", F.lit("")).alias("location_norm")
    )
    matched = index.match(forms).select(*QUERY).distinct()
    return (
        forms.join(matched, QUERY, "left_anti")
        .groupBy(*QUERY)
        .agg(F.count(F.lit(1)).alias("n_forms"))
        .select(F.col("term_q").alias("term_norm"), "location_norm", "n_forms")
    )


def popular_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most searched normalised terms per normalised location."""
    forms = se.normalize_forms(tables.search_forms(spark, base_dir)).where(
        F.col("term_norm").isNotNull() & (F.col("term_norm") != "")
        & F.col("location_norm").isNotNull() & (F.col("location_norm") != "")
    )
    counts = forms.groupBy("location_norm", "term_norm").agg(F.count(F.lit(1)).alias("n_forms"))
    w = Window.partitionBy("location_norm").orderBy(F.col("n_forms").desc(), F.col("term_norm").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_TERMS)
        .select("location_norm", "rank", "term_norm", "n_forms")
    )


def approx_frequent_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms asked for in at least 1 % of forms with a term, with their counts.

    Counting is one hash aggregation with map-side combining: each task holds at
    most one partial count per distinct term it sees and spills beyond memory,
    so the pass is bounded and the counts are exact (error 0).
    """
    terms = se.normalize_forms(tables.search_forms(spark, base_dir)).where(
        F.col("term_norm").isNotNull() & (F.col("term_norm") != "")
    )
    total = terms.count()
    counts = terms.groupBy("term_norm").agg(F.count(F.lit(1)).alias("n_forms_approx"))
    return counts.where(F.col("n_forms_approx") >= F.lit(FREQUENT_SHARE * total)).select(
        "term_norm", "n_forms_approx"
    )


def _keys_and_store(spark: SparkSession, base_dir: str):
    forms = se.keyed_forms(tables.search_forms(spark, base_dir))
    stored = pg.latest_usable_pages(tables.search_pages(spark, base_dir))
    return forms, stored


def search_miss_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """(search_key, n_forms): asked-for keys that no usable stored page answers."""
    forms, stored = _keys_and_store(spark, base_dir)
    return (
        forms.join(stored.select("search_key"), "search_key", "left_anti")
        .groupBy("search_key")
        .agg(F.count(F.lit(1)).alias("n_forms"))
    )


def _page_ids(ranked: DataFrame) -> DataFrame:
    """(search_key, business_ids) in rank order from ranked rows."""
    return ranked.groupBy("search_key").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "business_id"))), lambda x: x["business_id"]
        ).alias("business_ids")
    )


def _computed_ids(index: SearchIndex, keys: DataFrame) -> DataFrame:
    distinct_keys = keys.select("search_key", *QUERY, "sort_key").distinct()
    ids = _page_ids(index.ranked_keys(distinct_keys))
    return distinct_keys.select("search_key").join(ids, "search_key", "left").select(
        "search_key", F.coalesce("business_ids", F.array().cast("array<string>")).alias("business_ids")
    )


def answer_search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer each valid form from its stored page, or compute and store the missing page."""
    index = SearchIndex(spark, base_dir)
    forms, stored = _keys_and_store(spark, base_dir)
    keys = forms.select("search_key", *QUERY, "sort_key").distinct()
    misses = keys.join(stored.select("search_key"), "search_key", "left_anti")
    # Each missed key is ranked once; the page store and the answers both read the result.
    computed = cut_lineage(index.ranked_keys(misses), "computed_pages")
    pages = _pages_of(misses.select("search_key"), computed, index)
    write_pages_json(pages, run_folder(spark, "search_pages_json"))
    hits = (
        stored.join(keys.select("search_key").distinct(), "search_key", "left_semi")
        .select("search_key", F.posexplode("business_ids").alias("_pos", "business_id"))
        .select(
            "search_key",
            (F.col("_pos") + 1).cast("int").alias("rank"),
            "business_id",
            F.lit("stored").alias("source"),
        )
    )
    made = computed.select(
        "search_key", F.col("rank").cast("int").alias("rank"), "business_id", F.lit("computed").alias("source")
    )
    answers = hits.unionByName(made)
    return forms.select("request_id", "search_key").join(answers, "search_key").select(
        "request_id", "search_key", "rank", "business_id", "source"
    )


def merge_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page store after merging: latest usable stored pages plus computed pages for missed keys."""
    index = SearchIndex(spark, base_dir)
    forms, stored = _keys_and_store(spark, base_dir)
    kept = stored.select("search_key", F.lit("stored").alias("source"), "business_ids")
    misses = forms.join(stored.select("search_key"), "search_key", "left_anti")
    computed = _computed_ids(index, misses).select("search_key", F.lit("computed").alias("source"), "business_ids")
    return store(kept.unionByName(computed), spark, "merged_search_pages")


def stale_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored pages of asked-for keys whose ids differ from what would be computed now."""
    index = SearchIndex(spark, base_dir)
    forms, stored = _keys_and_store(spark, base_dir)
    asked = forms.join(stored.select("search_key"), "search_key", "left_semi")
    fresh = _computed_ids(index, asked).withColumnRenamed("business_ids", "fresh_ids")
    both = stored.select("search_key", F.col("business_ids").alias("stored_ids")).join(fresh, "search_key")
    return both.select(
        "search_key",
        F.size("stored_ids").cast("int").alias("n_stored"),
        F.size("fresh_ids").cast("int").alias("n_fresh"),
        (~F.col("stored_ids").eqNullSafe(F.col("fresh_ids"))).alias("stale"),
    )


def search_page_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored page that answered each valid form, and how old it was then."""
    forms = se.keyed_forms(tables.search_forms(spark, base_dir), carry=("ts",))
    return pg.page_age(forms, tables.search_pages(spark, base_dir))


def computed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """(search_key, page struct) for every distinct key of valid forms, ignoring stored pages."""
    index = SearchIndex(spark, base_dir)
    keys = se.keyed_forms(tables.search_forms(spark, base_dir)).select("search_key", *QUERY, "sort_key").distinct()
    return _pages_of(keys.select("search_key"), index.ranked_keys(keys), index)


def _pages_of(keys: DataFrame, ranked: DataFrame, index: SearchIndex) -> DataFrame:
    """(search_key, page struct) for each of ``keys``; one without a match gets an empty page."""
    pages = pg.page_records(ranked, index.catalog_with_stats)
    empty = F.struct(F.array().cast(pages.schema["page"].dataType["businesses"].dataType).alias("businesses"))
    return keys.join(pages, "search_key", "left").select(
        "search_key", F.coalesce(F.col("page"), empty).alias("page")
    )


def search_pages_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """(search_key, page): each asked-for key's freshly computed result page as JSON."""
    return computed_pages(spark, base_dir).select("search_key", pg.page_json(F.col("page")).alias("page"))


def store_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write computed pages as UTF-8 JSON keyed by search key and read the folder back."""
    folder = run_folder(spark, "search_pages_json")
    write_pages_json(computed_pages(spark, base_dir), folder)
    return page_summary(read_pages_json(spark, folder))


def parse_stored_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of every usable stored page, with its position."""
    return pg.flatten_pages(tables.search_pages(spark, base_dir))
