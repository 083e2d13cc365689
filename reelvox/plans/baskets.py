"""Movies that many users like together, as rules that suggest a further one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvox.plans.rating_quality import current_user_ratings
from reelvox.session import shared_dir

LIKED_FROM = 4.0


def movies_liked_together(ratings: DataFrame, least_percent: int = 1) -> DataFrame:
    """(liked_ids, also_liked_id, n_users, confidence, lift) for sets of movies of every size from two.

    A user likes a movie whose current rating is at least 4. Sets liked by at
    least ``least_percent`` of all users with a current rating are found by
    pattern growth: Spark deals each user's list to the movies that end a set,
    and no list of all pairs is built. A movie below the threshold is in no such
    set and is dropped first. At most 100 / ``least_percent`` times as many movies
    as a user likes on average are left, so their list fits on the driver.
    """
    from pyspark.ml.fpm import FPGrowth

    shared_dir(ratings.sparkSession)
    liked = F.when(F.col("rating") >= LIKED_FROM, F.col("movie_id"))
    baskets = (current_user_ratings(ratings).groupBy("user_id")
               .agg(F.collect_set(liked).alias("items")).select("items").checkpoint())
    n_users = baskets.count()
    if not n_users:
        return ratings.sparkSession.createDataFrame(
            [], "liked_ids ARRAY<BIGINT>, also_liked_id BIGINT, n_users BIGINT, confidence DOUBLE, lift DOUBLE")
    least = -(-least_percent * n_users // 100)
    # Half a user below the least number, so that no rounding error moves the threshold.
    found = FPGrowth(minSupport=(least - 0.5) / n_users, minConfidence=0.0).fit(baskets)
    return found.associationRules.select(
        F.array_sort("antecedent").alias("liked_ids"), F.col("consequent")[0].alias("also_liked_id"),
        F.round(F.col("support") * n_users).cast("bigint").alias("n_users"), "confidence", "lift")
