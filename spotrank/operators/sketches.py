"""Bounded-memory estimates: per-business star quantiles from mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrank.operators.ratings import dedup_reviews

# percentile_approx keeps a Greenwald-Khanna summary per group; its rank error is
# at most n / accuracy, here 0.1 % of a business's ratings.
QUANTILE_ACCURACY = 1000


def approx_star_quantiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(business_id, p50, p90): star values at the median and 90th percentile.

    The summaries are built per task and merged, so a business holding a large
    share of all reviews never gathers its ratings in one place.
    """
    rated = dedup_reviews(
        reviews.where(F.col("stars").isNotNull()).select("review_id", "business_id", "stars")
    )
    q = F.percentile_approx("stars", [0.5, 0.9], accuracy)
    return rated.groupBy("business_id").agg(q.alias("_q")).select(
        "business_id", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )
