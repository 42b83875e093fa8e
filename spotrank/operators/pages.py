"""Result pages: parse stored pages, pick the usable one per key, and build new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrank.functions import jsonv
from spotrank.operators.asof import last_known


def _page_variant() -> F.Column:
    return jsonv.parse(F.col("body"))


def with_usability(pages: DataFrame) -> DataFrame:
    """Add ``_businesses`` (array<variant>) and ``usable``.

    A page is usable when its body is a JSON object whose 'businesses' member is
    an array; an empty array counts.
    """
    v = _page_variant()
    items = jsonv.member(v, "businesses")
    usable = jsonv.is_object(v) & jsonv.is_array(items)
    return pages.withColumn("usable", usable).withColumn(
        "_businesses", F.when(F.col("usable"), F.try_variant_get(items, "$", "array<variant>"))
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every usable stored page, keeping its 1-based position."""
    usable = with_usability(pages).where(F.col("usable"))
    exploded = usable.select("page_id", "search_key", F.posexplode("_businesses").alias("_pos", "e"))
    e = F.col("e")
    loc = jsonv.member(e, "location")
    count_text = jsonv.string_value(jsonv.member(e, "review_count"))
    count_int = jsonv.integer_value(jsonv.member(e, "review_count"), "long")
    review_count = F.coalesce(
        F.when(count_text.rlike(r"^[+-]?[0-9]+\z"), count_text.try_cast("long")),
        count_int,
    )

    def loc_field(name: str) -> F.Column:
        return F.when(jsonv.is_object(loc), jsonv.string_value(jsonv.member(loc, name)))

    return exploded.select(
        "page_id",
        "search_key",
        (F.col("_pos") + 1).cast("int").alias("position"),
        jsonv.string_value(jsonv.member(e, "id")).alias("business_id"),
        jsonv.string_value(jsonv.member(e, "name")).alias("name"),
        jsonv.string_value(jsonv.member(e, "image_url")).alias("image_url"),
        review_count.alias("review_count"),
        jsonv.number_value(jsonv.member(e, "rating")).cast("float").alias("rating"),
        loc_field("address1").alias("address1"),
        loc_field("city").alias("city"),
        loc_field("state").alias("state"),
        loc_field("zip_code").alias("zip_code"),
    )


def latest_usable_pages(pages: DataFrame) -> DataFrame:
    """Per search_key, the usable page with the latest stored_at, then larger page_id.

    Returns (search_key, page_id, business_ids array<string>) with each element's
    'id' in order (null where it is not a string).
    """
    usable = with_usability(pages).where(F.col("usable"))
    latest = usable.groupBy("search_key").agg(
        F.max_by(F.struct("page_id", "_businesses"), F.struct("stored_at", "page_id")).alias("p")
    )
    ids = F.transform(F.col("p._businesses"), lambda e: jsonv.string_value(jsonv.member(e, "id")))
    return latest.select("search_key", F.col("p.page_id").alias("page_id"), ids.alias("business_ids"))


def page_age(forms: DataFrame, pages: DataFrame) -> DataFrame:
    """(request_id, search_key, page_id, age_seconds): the stored page that answered each form.

    That is the latest usable page of the form's key stored by the form's ``ts``; both values
    are null without one.
    """
    usable = with_usability(pages).where(F.col("usable")).select("search_key", "stored_at", "page_id")
    answered = last_known(
        forms.select("request_id", "search_key", "ts"), usable, ["search_key"], "ts", "stored_at", "page_id", F.struct("page_id", "stored_at"), "page"
    )
    age = (F.unix_micros("ts") - F.unix_micros("page.stored_at")) / 1e6
    return answered.select("request_id", "search_key", "page.page_id", age.alias("age_seconds"))


def page_records(ranked: DataFrame, catalog_with_stats: DataFrame) -> DataFrame:
    """Nest ranked rows (search_key, rank, business_id) into one page struct per key.

    Returns (search_key, page struct<businesses: array<record>>) in the client's
    record shape: review_count is the decimal count as a string, rating the mean.
    """
    record = F.struct(
        F.col("business_id").alias("id"),
        F.col("name"),
        F.col("image_url"),
        F.col("review_count").cast("string").alias("review_count"),
        F.col("rating").cast("double").alias("rating"),
        F.struct("address1", "city", "state", "zip_code").alias("location"),
    )
    details = catalog_with_stats.select(
        "business_id", "name", "image_url", "address1", "city", "state", "zip_code",
        F.col("review_count").alias("_rc"), F.col("rating").alias("_rt"),
    )
    rows = ranked.select("search_key", "rank", "business_id").join(details, "business_id").withColumn(
        "review_count", F.col("_rc")
    ).withColumn("rating", F.col("_rt"))
    nested = rows.groupBy("search_key").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), record.alias("r")))).alias("_items")
    )
    return nested.select(
        "search_key", F.struct(F.transform("_items", lambda x: x["r"]).alias("businesses")).alias("page")
    )


def page_json(page: F.Column) -> F.Column:
    """A page struct as JSON text; null members are written as null, never dropped."""
    return F.to_json(page, {"ignoreNullFields": "false"})
