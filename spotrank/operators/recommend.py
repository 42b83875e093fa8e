"""Per-location recommendation: fit each location's model, score, rank and explain.

Models are kept as factor tables ``(city, state, <id>, f0, f1)``; scoring any
number of users is a join on the location plus the exact pruned top-k of
``spotrank.operators.topk``.  A request names a user, a location and a count;
it is answered from that location's model only, so indexes never cross models.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrank.operators import als
from spotrank.operators.als import AlsParams
from spotrank.operators.indexing import index_users_and_businesses, rating_matrix
from spotrank.operators.ratings import catalog_locations
from spotrank.operators.topk import top_k_by_dot
from spotrank.session import cut_lineage

LOCATION = ["city", "state"]


@dataclass(frozen=True)
class LocationModels:
    """Factor tables of every fitted location.

    user_factors: (city, state, user_id, f0, f1); business_factors:
    (city, state, business_id, f0, f1).  f0 and f1 hold single-precision values.
    """

    user_factors: DataFrame
    business_factors: DataFrame


def train_location_models(training: DataFrame, params: AlsParams = AlsParams()) -> LocationModels:
    """Fit one independent model per location from its training rows.

    Each location has its own dense user and business indexes (most active first).  One fit
    covers all locations, and the factors are decoded back to ids.
    """
    training = cut_lineage(training.select(*LOCATION, "user_id", "business_id", "stars"), "training_rows")
    users, businesses = index_users_and_businesses(training)
    users = cut_lineage(als.number_over_locations(users, "user_index"), "user_numbers")
    businesses = cut_lineage(als.number_over_locations(businesses, "business_index"), "business_numbers")
    largest = max(users.count(), businesses.count())
    if not largest:
        none = training.select(*LOCATION, "user_id", "business_id", F.lit(0.0).alias("f0"), F.lit(0.0).alias("f1"))
        return LocationModels(none.drop("business_id"), none.drop("user_id"))
    if largest > als.LARGEST_ID:
        raise ValueError(f"{largest} users or businesses exceed one fit; train groups of locations apart")
    model = als.fit(rating_matrix(training, users, businesses), params)
    return LocationModels(
        als.factors(model.userFactors, users, "user_index", "user_id"),
        als.factors(model.itemFactors, businesses, "business_index", "business_id"),
    )


def fit_summary(training: DataFrame, models: LocationModels, params: AlsParams = AlsParams()) -> DataFrame:
    """(city, state, n_rows, iterations, train_rmse): how well each location's model fits its training rows."""
    users = models.user_factors.select(*LOCATION, "user_id", F.col("f0").alias("u0"), F.col("f1").alias("u1"))
    fitted = training.join(users, [*LOCATION, "user_id"]).join(models.business_factors, [*LOCATION, "business_id"])
    error = F.col("stars") - (F.col("u0") * F.col("f0") + F.col("u1") * F.col("f1"))
    return fitted.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(params.max_iter).alias("iterations"), F.sqrt(F.avg(error * error)).alias("train_rmse")
    )


def evaluate(ratings: DataFrame, training: DataFrame, models: LocationModels) -> DataFrame:
    """(city, state, n_ratings, n_scored, rmse, baseline_rmse): the models' error on new ratings.

    ``ratings`` are (city, state, user_id, business_id, stars) rows the models never saw.  Those
    whose user and business both have factors there are scored; the baseline predicts the mean
    of the location's training stars.
    """
    users = models.user_factors.select(*LOCATION, "user_id", F.col("f0").alias("u0"), F.col("f1").alias("u1"))
    means = training.groupBy(*LOCATION).agg(F.avg("stars").alias("mean"))
    known = ratings.join(users, [*LOCATION, "user_id"], "left").join(
        models.business_factors, [*LOCATION, "business_id"], "left"
    ).join(means, LOCATION, "left")
    error = F.col("stars") - (F.col("u0") * F.col("f0") + F.col("u1") * F.col("f1"))
    plain = F.when(error.isNotNull(), F.col("stars") - F.col("mean"))
    return known.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count(error).alias("n_scored"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.sqrt(F.avg(plain * plain)).alias("baseline_rmse"),
    )


def coverage(catalog: DataFrame, training: DataFrame, recs: DataFrame) -> DataFrame:
    """(city, state, n_businesses, n_candidates, n_recommended, coverage) of every catalog location.

    Candidates are the businesses with training rows; ``recs`` holds the users' lists.
    """
    def businesses(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*LOCATION).agg(F.countDistinct("business_id").alias(name))

    counted = businesses(catalog_locations(catalog), "n_businesses").join(
        businesses(training, "n_candidates"), LOCATION, "left"
    ).join(businesses(recs, "n_recommended"), LOCATION, "left").fillna(0, ["n_candidates", "n_recommended"])
    return counted.withColumn("coverage", F.col("n_recommended") / F.col("n_businesses"))


def factor_table(models: LocationModels) -> DataFrame:
    """Both factor tables as one: (city, state, kind, id, features array<float>)."""
    def side(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        return df.select(
            *LOCATION,
            F.lit(kind).alias("kind"),
            F.col(id_col).alias("id"),
            F.array(F.col("f0").cast("float"), F.col("f1").cast("float")).alias("features"),
        )

    return side(models.user_factors, "user", "user_id").unionByName(
        side(models.business_factors, "business", "business_id")
    )


def models_from_factor_table(factors: DataFrame) -> LocationModels:
    """Inverse of ``factor_table``."""
    f0 = F.col("features")[0].cast("double").alias("f0")
    f1 = F.col("features")[1].cast("double").alias("f1")
    users = factors.where(F.col("kind") == "user").select(*LOCATION, F.col("id").alias("user_id"), f0, f1)
    items = factors.where(F.col("kind") == "business").select(
        *LOCATION, F.col("id").alias("business_id"), f0, f1
    )
    return LocationModels(users, items)


def _first_last_code_points(col: str) -> tuple[Column, Column]:
    return F.ascii(F.col(col)), F.ascii(F.substring(F.col(col), -1, 1))


def stand_in_models(training: DataFrame) -> LocationModels:
    """Fixed factors that replace a trained model, to check scoring and ranking alone.

    For an id with first and last code points a and z, a user's vector is
    ((a mod 13 + 1) / 8, (z mod 7) / 8) and a business's is ((a mod 17 + 1) / 8,
    (z mod 11) / 8).  The values are multiples of 1/8, so dot products are exact.
    """
    ua, uz = _first_last_code_points("user_id")
    ba, bz = _first_last_code_points("business_id")
    users = training.select(*LOCATION, "user_id").distinct().select(
        *LOCATION,
        "user_id",
        ((ua % 13 + 1).cast("double") / 8).alias("f0"),
        ((uz % 7).cast("double") / 8).alias("f1"),
    )
    items = training.select(*LOCATION, "business_id").distinct().select(
        *LOCATION,
        "business_id",
        ((ba % 17 + 1).cast("double") / 8).alias("f0"),
        ((bz % 11).cast("double") / 8).alias("f1"),
    )
    return LocationModels(users, items)


def _items(models: LocationModels) -> DataFrame:
    return models.business_factors.select(
        *LOCATION, "business_id", F.col("f0").alias("v0"), F.col("f1").alias("v1")
    )


def rated_pairs(training: DataFrame) -> DataFrame:
    """(city, state, user_id, business_id) of every rating in the training rows."""
    return training.select(*LOCATION, "user_id", "business_id").distinct()


def recommend_requests(
    requests: DataFrame,
    models: LocationModels,
    *,
    rated: DataFrame | None = None,
    score_type: str = "float",
) -> DataFrame:
    """Answer (request_id, user_id, count, city, state) requests from the location models.

    A request gets ranks 1..min(count, candidates) by score descending, ties by
    business_id; none when count <= 0, the location has no model or the user none
    there.  With ``rated`` (from ``rated_pairs``), businesses the user already rated
    in that location are not candidates.  Equal requests (same location, user and
    count) are ranked once and the list is fanned out to each request id.
    """
    asked = requests.select("request_id", *LOCATION, "user_id", "count").where(F.col("count") > 0)
    distinct = asked.select(*LOCATION, "user_id", "count").distinct().withColumn(
        "_q", F.concat_ws("\u0000", F.col("user_id"), F.col("count").cast("string"))
    )
    queries = distinct.join(
        models.user_factors.select(*LOCATION, "user_id", F.col("f0").alias("q0"), F.col("f1").alias("q1")),
        [*LOCATION, "user_id"],
    )
    exclude = None
    if rated is not None:
        exclude = queries.select(*LOCATION, "user_id", "_q").join(rated, [*LOCATION, "user_id"]).select(
            *LOCATION, "_q", "business_id"
        )
    ranked = top_k_by_dot(
        queries.select(*LOCATION, "_q", "q0", "q1", "count"),
        _items(models),
        LOCATION,
        "_q",
        "business_id",
        "count",
        exclude=exclude,
        score_type=score_type,
    )
    lists = ranked.join(distinct, [*LOCATION, "_q"]).select(*LOCATION, "user_id", "count", "rank", "business_id", "score")
    return asked.join(lists, [*LOCATION, "user_id", "count"]).select("request_id", "rank", "business_id", "score")


def recommend_users(
    users: DataFrame, models: LocationModels, k: int, *, score_type: str = "float"
) -> DataFrame:
    """Top-k for (city, state, user_id) rows: (city, state, user_id, rank, business_id, score)."""
    queries = users.select(*LOCATION, "user_id").join(
        models.user_factors.select(*LOCATION, "user_id", F.col("f0").alias("q0"), F.col("f1").alias("q1")),
        [*LOCATION, "user_id"],
    ).withColumn("_k", F.lit(k))
    ranked = top_k_by_dot(
        queries, _items(models), LOCATION, "user_id", "business_id", "_k", score_type=score_type
    )
    return ranked.select(*LOCATION, "user_id", "rank", "business_id", "score")


def recommend_all_users(models: LocationModels, k: int = 10, *, score_type: str = "float") -> DataFrame:
    """Top-k for every user of every location."""
    return recommend_users(models.user_factors.select(*LOCATION, "user_id"), models, k, score_type=score_type)


def classify_requests(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Whether each request can be answered, before any model is trained.

    status: 'bad_count' (count <= 0), 'unknown_location' (no training rows at the
    exact city and state), 'unknown_user' (the user has none there) or 'ok';
    n_candidates: businesses with training rows in the location.
    """
    per_location = training.groupBy(*LOCATION).agg(F.countDistinct("business_id").alias("n_candidates"))
    known_users = training.select(*LOCATION, "user_id").distinct().withColumn("_user_known", F.lit(True))
    joined = requests.join(per_location, LOCATION, "left").join(known_users, [*LOCATION, "user_id"], "left")
    status = (
        F.when(F.col("count") <= 0, F.lit("bad_count"))
        .when(F.col("n_candidates").isNull(), F.lit("unknown_location"))
        .when(F.col("_user_known").isNull(), F.lit("unknown_user"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id", status.alias("status"), F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates")
    )


def busiest_location_top_user(training: DataFrame) -> DataFrame:
    """One row (city, state, user_id): the location with most training rows and its most active user.

    Ties go to the smaller city then state, and to the smaller user_id.
    """
    loc = (
        training.groupBy(*LOCATION)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "city", "state")
        .limit(1)
        .select(*LOCATION)
    )
    users = training.join(loc, LOCATION, "left_semi").groupBy(*LOCATION, "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return users.orderBy(F.col("n").desc(), "user_id").limit(1).select(*LOCATION, "user_id")


def recommendation_id_sets(recs: DataFrame) -> DataFrame:
    """(request_id, business_ids): the distinct recommended ids, sorted, per request with any."""
    return recs.groupBy("request_id").agg(F.array_sort(F.collect_set("business_id")).alias("business_ids"))


def recommendations_to_json(requests: DataFrame, recs: DataFrame) -> DataFrame:
    """(request_id, response): the JSON array of recommended ids in rank order; '[]' when none."""
    ordered = recs.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "business_id"))), lambda x: x["business_id"]).alias("ids")
    )
    return requests.select("request_id").join(ordered, "request_id", "left").select(
        "request_id", F.to_json(F.coalesce(F.col("ids"), F.array().cast("array<string>"))).alias("response")
    )


def hydrate_recommendations(recs: DataFrame, catalog_with_stats: DataFrame) -> DataFrame:
    """Ranked ids expanded into display records; ids unknown to the catalog drop out, ranks stay."""
    details = catalog_with_stats.select(
        "business_id", "name", "image_url", "review_count", "rating", "address1", "city", "state", "zip_code"
    )
    return recs.select("request_id", "rank", "business_id").join(details, "business_id").select(
        "request_id", "rank", "business_id", "name", "image_url", "review_count",
        F.col("rating").cast("double").alias("rating"), "address1", "city", "state", "zip_code",
    )
