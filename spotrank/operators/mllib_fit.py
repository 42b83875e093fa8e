"""One location's model, for requests that name a single location.

``recommend.train_location_models`` fits all locations at once.  A single location needs
no join of factor tables: MLlib ranks its businesses, and the nested result becomes rows.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrank.operators import als
from spotrank.operators.als import AlsParams
from spotrank.operators.indexing import decode_business_ids, index_businesses, index_users, rating_matrix
from spotrank.operators.recommend import LocationModels

LOCATION = ["city", "state"]


def fit_one_location(training: DataFrame, params: AlsParams = AlsParams()) -> tuple[ALSModel, LocationModels, DataFrame, DataFrame]:
    """Fit MLlib's ALS on the training rows of exactly one location.

    Returns the model, its factors as factor tables, and the user and business
    index tables the model was fitted on.
    """
    if training.select(*LOCATION).distinct().limit(2).count() > 1:
        raise ValueError("fit_one_location takes the training rows of a single location")
    users = index_users(training)
    businesses = index_businesses(training)
    matrix = rating_matrix(training, users, businesses)
    model = als.fit(matrix, params)
    f0, f1 = F.col("features")[0].cast("double"), F.col("features")[1].cast("double")
    user_factors = model.userFactors.join(
        users.select(*LOCATION, "user_id", F.col("user_index").alias("id")), "id"
    ).select(*LOCATION, "user_id", f0.alias("f0"), f1.alias("f1"))
    business_factors = model.itemFactors.join(
        businesses.select(*LOCATION, "business_id", F.col("business_index").alias("id")), "id"
    ).select(*LOCATION, "business_id", f0.alias("f0"), f1.alias("f1"))
    return model, LocationModels(user_factors, business_factors), users, businesses


def explode_recommendations(nested: DataFrame) -> DataFrame:
    """MLlib's recommendations array<struct<business_index, rating>> as ranked rows; other columns stay."""
    keys = [c for c in nested.columns if c != "recommendations"]
    return nested.select(*keys, F.posexplode("recommendations").alias("_pos", "_r")).select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_r.business_index").alias("business_index"),
        F.col("_r.rating").alias("score"),
    )


def recommend_with_model(
    model: ALSModel, users: DataFrame, businesses: DataFrame, wanted: DataFrame, k: int
) -> DataFrame:
    """Top-k from a fitted model for the wanted (city, state, user_id) rows, decoded to ids."""
    subset = users.join(wanted.select(*LOCATION, "user_id").distinct(), [*LOCATION, "user_id"], "left_semi")
    if k <= 0:
        return subset.select(*LOCATION, "user_id").limit(0)
    nested = model.recommendForUserSubset(subset.select("user_index"), k)
    rows = explode_recommendations(nested).join(subset.select(*LOCATION, "user_id", "user_index"), "user_index")
    return decode_business_ids(rows, businesses).select(*LOCATION, "user_id", "rank", "business_id", "score")


def answer_from_saved_lists(requests: DataFrame, saved: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """(request_id, rank, business_id, score) from saved model output, without a fit.

    saved: (city, state, user_index, recommendations), best first, as MLlib returns them; users
    and businesses are the index tables of the same fit.  A request gets up to ``count`` entries,
    and none if its user has no index in that exact location.
    """
    asked = requests.where(F.col("count") > 0).select("request_id", *LOCATION, "user_id", "count")
    found = asked.join(users.select(*LOCATION, "user_id", "user_index"), [*LOCATION, "user_id"])
    lists = found.join(saved, [*LOCATION, "user_index"]).select(
        "request_id", *LOCATION, F.slice("recommendations", F.lit(1), F.col("count")).alias("recommendations")
    )
    return decode_business_ids(explode_recommendations(lists), businesses).select("request_id", "rank", "business_id", "score")
