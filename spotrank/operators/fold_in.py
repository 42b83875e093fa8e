"""Vectors for users a model never saw, from their ratings and the saved business factors.

With the businesses' vectors fixed, a user's best vector is a small least-squares problem of two
unknowns.  Its sums add up rating by rating, so one grouping solves it for every user at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrank.operators.ratings import LOCATION


def user_factors(ratings: DataFrame, business_factors: DataFrame, reg: float = 0.3) -> DataFrame:
    """(city, state, user_id, f0, f1, n_ratings) of the users with ``ratings`` of known businesses.

    ratings: (city, state, user_id, business_id, stars); every row counts.  The vector u has no
    negative part and minimises the sum of (stars - u.b)^2, plus ``reg`` times the number of ratings
    times |u|^2, as the models' own fit does.
    """
    def total(value: F.Column) -> F.Column:
        return F.sum(value.cast("double"))

    b0, b1 = F.col("f0"), F.col("f1")
    sums = ratings.join(business_factors, [*LOCATION, "business_id"]).groupBy(*LOCATION, "user_id").agg(
        F.count(F.lit(1)).alias("n"), total(b0 * b0).alias("a00"), total(b0 * b1).alias("a01"), total(b1 * b1).alias("a11"),
        total(b0 * F.col("stars")).alias("r0"), total(b1 * F.col("stars")).alias("r1"),
    )
    a00, a11 = F.col("a00") + reg * F.col("n"), F.col("a11") + reg * F.col("n")
    a01, r0, r1 = F.col("a01"), F.col("r0"), F.col("r1")
    determinant = a00 * a11 - a01 * a01
    u0, u1 = (r0 * a11 - r1 * a01) / determinant, (r1 * a00 - r0 * a01) / determinant
    # If a part would be negative, it is zero and the other one alone fits best.
    only0, only1 = F.greatest(r0, F.lit(0.0)) / a00, F.greatest(r1, F.lit(0.0)) / a11
    first = only0 * only0 * a00 >= only1 * only1 * a11
    inside = (u0 >= 0) & (u1 >= 0)
    return sums.select(
        *LOCATION, "user_id",
        F.when(inside, u0).when(first, only0).otherwise(0.0).alias("f0"),
        F.when(inside, u1).when(first, 0.0).otherwise(only1).alias("f1"),
        F.col("n").alias("n_ratings"),
    )
