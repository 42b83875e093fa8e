"""Recommendation jobs over the stored review log, catalog and requests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrank import tables
from spotrank.operators import catalog as cat
from spotrank.operators import fold_in, geo, mllib_fit, opinions, ratings, recommend, replay, search
from spotrank.operators.als import AlsParams
from spotrank.operators.indexing import index_businesses, index_users, index_users_and_businesses
from spotrank.operators.posts import posts_as_training_input
from spotrank.operators.recommend import LocationModels
from spotrank.plans.posts import accepted_posts, stored_posts
from spotrank.plans.search import SearchIndex
from spotrank.plans.storage import store
from spotrank.session import checkpoint_root, cut_lineage

LOCATION = ["city", "state"]
TOP_N = 10
VISIT_M = 100.0  # metres from a business within which a position fix is a visit


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows of every location from the stored reviews and catalog."""
    return ratings.training_rows(tables.reviews(spark, base_dir), tables.catalog(spark, base_dir))


def fitted_models(spark: SparkSession, training: DataFrame, params: AlsParams = AlsParams()) -> LocationModels:
    """Fit every location's model; the decoded factor tables are written once for scoring."""
    models = recommend.train_location_models(training, params)
    return LocationModels(
        cut_lineage(models.user_factors, "user_factor_table"),
        cut_lineage(models.business_factors, "business_factor_table"),
    )


def train_location_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and business factor tables of every location's model."""
    training = training_rows(spark, base_dir)
    models = recommend.train_location_models(training)
    return store(recommend.factor_table(models), spark, "location_factors", by_location=True)


def location_model_fit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows, iterations and training error of each location's model.

    Every refit's summary is kept in a folder of its own, named by the time of the fit.
    """
    training = cut_lineage(training_rows(spark, base_dir), "training_rows")
    summary = recommend.fit_summary(training, recommend.train_location_models(training))
    fitted_at = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{checkpoint_root(spark)}/spotrank/location_model_fits/fitted_at={fitted_at}"
    summary.write.parquet(path)
    return spark.read.schema(summary.schema).parquet(path)


def user_index_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """(city, state, user_id, user_index, n_ratings): dense per-location user indexes, most active first."""
    return index_users(training_rows(spark, base_dir))


def business_index_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """(city, state, business_id, business_index, n_ratings): dense per-location business indexes."""
    return index_businesses(training_rows(spark, base_dir))


def location_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: reviews, distinct users and businesses, and mean stars of its training rows."""
    return ratings.location_activity(training_rows(spark, base_dir))


def approx_distinct_reviewers_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: an estimate of its distinct reviewers (within a few percent)."""
    return ratings.approx_distinct_reviewers(training_rows(spark, base_dir))


def recommend_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every recommendation request from its location's model; rated businesses stay."""
    models = fitted_models(spark, training_rows(spark, base_dir))
    return recommend.recommend_requests(tables.rec_requests(spark, base_dir), models)


def recommend_with_ratings_so_far(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer each request from models that know the ratings posted before its day.

    ``n_rows`` is the number of training rows that the location had by then.  New posts go to the
    lasting store first, and all stored posts count.
    """
    requests = tables.rec_requests(spark, base_dir).where("count > 0")
    posted = stored_posts(spark, base_dir)
    days = posted.select(F.concat(F.lit("post:"), F.col("post_id").cast("string")).alias("review_id"), replay.utc_day("received_at").alias("day"))
    located = ratings.training_rows(posts_as_training_input(posted), tables.catalog(spark, base_dir))
    located = cut_lineage(located.join(days, "review_id"), "posted_ratings")
    return replay.recommend_as_of_day(requests, training_rows(spark, base_dir), located)


def recommend_unrated_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``recommend_top_k`` but businesses the user rated there are not candidates."""
    training = training_rows(spark, base_dir)
    models = fitted_models(spark, training)
    return recommend.recommend_requests(
        tables.rec_requests(spark, base_dir), models, rated=recommend.rated_pairs(training)
    )


def recommend_all_users_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten for every user of every location, stored partitioned by location."""
    models = fitted_models(spark, training_rows(spark, base_dir))
    recs = recommend.recommend_all_users(models, TOP_N)
    return store(recs, spark, "recommendations_by_location", by_location=True)


def recommend_from_visits_reviews_and_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten for every user of every location, from visits and review texts as well as ratings."""
    catalog = tables.catalog(spark, base_dir)
    reviews = ratings.dedup_reviews(tables.reviews(spark, base_dir).select("review_id", "user_id", "business_id", "stars", "text"))
    visits = geo.resolve_fixes(tables.location_fixes(spark, base_dir), catalog, VISIT_M)
    models = fitted_models(spark, opinions.opinions(reviews, catalog, visits))
    return recommend.recommend_all_users(models, TOP_N)


def recommendation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of each location's businesses that some user's top ten shows."""
    training = cut_lineage(training_rows(spark, base_dir), "training_rows")
    recs = recommend.recommend_all_users(fitted_models(spark, training), TOP_N)
    return recommend.coverage(tables.catalog(spark, base_dir), training, recs)


def evaluate_models_on_new_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's model against the ratings posted after its training data."""
    training = cut_lineage(training_rows(spark, base_dir), "training_rows")
    places = ratings.catalog_locations(tables.catalog(spark, base_dir))
    posted = accepted_posts(spark, base_dir).join(places, "business_id")
    return recommend.evaluate(posted, training, fitted_models(spark, training))


def stored_indexes(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The user and business ids of every location with their indexes, stored by location."""
    users, businesses = index_users_and_businesses(training_rows(spark, base_dir))
    return store(users, spark, "user_indexes", by_location=True), store(businesses, spark, "business_indexes", by_location=True)


def recommend_top10_busiest_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest location's ten best businesses for its most active reviewer."""
    training = training_rows(spark, base_dir)
    target = recommend.busiest_location_top_user(training)
    scoped = training.join(target.select(*LOCATION), LOCATION, "left_semi")
    _, models, _, _ = mllib_fit.fit_one_location(cut_lineage(scoped, "busiest_location"))
    return recommend.recommend_users(target, models, TOP_N)


def score_top_k_fixed_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's top ten per location from the stand-in factors (exact scores)."""
    training = training_rows(spark, base_dir)
    models = recommend.stand_in_models(training)
    return recommend.recommend_all_users(models, TOP_N, score_type="double")


def fold_in_posted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten for everyone who posted a rating, from the saved stand-in factors, without a new fit."""
    training = cut_lineage(training_rows(spark, base_dir), "training_rows")
    saved = recommend.stand_in_models(training).business_factors
    posted = ratings.training_rows(posts_as_training_input(accepted_posts(spark, base_dir)), tables.catalog(spark, base_dir))
    posted = cut_lineage(posted.join(saved.select(*LOCATION, "business_id"), [*LOCATION, "business_id"], "left_semi"), "posted_ratings")
    posters = posted.select(*LOCATION, "user_id").distinct()
    known = training.join(posters, [*LOCATION, "user_id"], "left_semi").unionByName(posted)
    users = cut_lineage(fold_in.user_factors(known, saved), "folded_in")
    lists = recommend.recommend_all_users(LocationModels(users.drop("n_ratings"), saved), TOP_N, score_type="rounded")
    return lists.join(users.select(*LOCATION, "user_id", "n_ratings"), [*LOCATION, "user_id"])


def recommend_unrated_fixed_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's best unrated businesses from the stand-in factors (exact scores)."""
    training = training_rows(spark, base_dir)
    models = recommend.stand_in_models(training)
    return recommend.recommend_requests(
        tables.rec_requests(spark, base_dir), models, rated=recommend.rated_pairs(training), score_type="double"
    )


def fixed_factor_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request_id, rank, business_id, score) from the stand-in factors, rated businesses kept."""
    training = training_rows(spark, base_dir)
    models = recommend.stand_in_models(training)
    return recommend.recommend_requests(tables.rec_requests(spark, base_dir), models, score_type="double")


def classify_rec_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request_id, status, n_candidates): whether each request can be answered, and why not."""
    return recommend.classify_requests(tables.rec_requests(spark, base_dir), training_rows(spark, base_dir))


def recommendation_id_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request_id, business_ids): each request's recommended ids as a sorted set."""
    return recommend.recommendation_id_sets(fixed_factor_recommendations(spark, base_dir))


def recommendations_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request_id, response): each request's ranked ids as the JSON array the service returns."""
    return recommend.recommendations_to_json(
        tables.rec_requests(spark, base_dir), fixed_factor_recommendations(spark, base_dir)
    )


def hydrate_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's ranked ids expanded into display records; ids the catalog lacks drop out."""
    catalog = cat.with_review_stats(tables.catalog(spark, base_dir), tables.reviews(spark, base_dir))
    return recommend.hydrate_recommendations(fixed_factor_recommendations(spark, base_dir), catalog)


def recommend_for_latest_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten per user for the location of their latest resolved position fix."""
    catalog = tables.catalog(spark, base_dir)
    located = geo.latest_location(geo.resolve_fixes(tables.location_fixes(spark, base_dir), catalog))
    models = fitted_models(spark, training_rows(spark, base_dir))
    recs = recommend.recommend_users(located.select(*LOCATION, "user_id"), models, TOP_N)
    return recs.select("user_id", *LOCATION, "rank", "business_id", "score")


def personalised_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each form's twenty best matches by the stars that the locations' models predict for its user."""
    models = fitted_models(spark, training_rows(spark, base_dir))
    index = SearchIndex(spark, base_dir)
    return search.personal_ranking(tables.search_forms(spark, base_dir), index, index.catalog, models)
