"""One spelling for every place of the catalog, and a place for businesses that lack one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrank.functions.geo import valid_coordinates
from spotrank.functions.text import normalize_text
from spotrank.operators.geo import nearest_place
from spotrank.session import cut_lineage

_PLACE = ["_city", "_state"]


def _name(column: str) -> Column:
    """The name without regard to case and surrounding white space; null if nothing is left."""
    return F.nullif(normalize_text(column), F.lit(""))


def repair_locations(catalog: DataFrame) -> DataFrame:
    """(business_id, city, state, source) of every business.

    kept, respelled: the business has a city and a state, and gets the spelling that most
    businesses of that place have.  nearest: a name was missing; both come from the nearest business
    with a place within 50 km, which must agree in the name that was there.  none: there is no such
    business, and the names stay as stored.
    """
    rows = catalog.select("business_id", "city", "state", "latitude", "longitude", _name("city").alias("_city"), _name("state").alias("_state"))
    rows = cut_lineage(rows, "named_places")
    whole = F.col("_city").isNotNull() & F.col("_state").isNotNull()
    spellings = rows.where(whole).groupBy(*_PLACE, "city", "state").agg((-F.count(F.lit(1))).alias("n"))
    usual = spellings.groupBy(*_PLACE).agg(F.min(F.struct("n", "city", "state")).alias("u")).select(
        *_PLACE, F.col("u.city").alias("new_city"), F.col("u.state").alias("new_state")
    )
    located = cut_lineage(rows.where(whole).join(usual, _PLACE), "located")
    kept = (F.col("city") == F.col("new_city")) & (F.col("state") == F.col("new_state"))
    respelled = located.select(
        "business_id", F.col("new_city").alias("city"), F.col("new_state").alias("state"),
        F.when(kept, "kept").otherwise("respelled").alias("source"),
    )

    usable = valid_coordinates(F.col("latitude"), F.col("longitude"))
    by_city, by_state = F.concat(F.lit("city:"), "_city"), F.concat(F.lit("state:"), "_state")
    places = located.where(usable).select(
        "business_id", F.col("new_city").alias("city"), F.col("new_state").alias("state"), F.col("latitude").alias("p_lat"),
        F.col("longitude").alias("p_lon"), F.explode(F.array(F.lit("any"), by_city, by_state)).alias("agrees"),
    )
    lost = rows.where(~whole)
    asked = lost.where(usable).select(
        F.col("business_id").alias("fix_id"), "latitude", "longitude", F.coalesce(by_city, by_state, F.lit("any")).alias("agrees")
    )
    found = nearest_place(asked, places, same=["agrees"]).select(
        F.col("fix_id").alias("business_id"), F.col("city").alias("new_city"), F.col("state").alias("new_state")
    )
    near = F.col("new_city").isNotNull()
    return respelled.unionByName(lost.join(found, "business_id", "left").select(
        "business_id", F.when(near, F.col("new_city")).otherwise(F.col("city")).alias("city"),
        F.when(near, F.col("new_state")).otherwise(F.col("state")).alias("state"), F.when(near, "nearest").otherwise("none").alias("source"),
    ))
