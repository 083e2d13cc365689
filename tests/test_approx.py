"""Approximate statistics stay within their stated error of the exact values."""

import pandas as pd
from pyspark.sql import functions as F

from reelvox import jobs
from reelvox.plans.ratings import valid_ratings
from reelvox.sources.tables import Tables
from tests.conftest import data_dir

SF = "sf0.01"
LARGE = "sf0.1"  # estimates of middling groups only go wrong where there are many


def test_distinct_reviews_per_category_within_five_percent(spark):
    approx = jobs.approx_distinct_reviews_per_category(spark, data_dir(SF)).toPandas()
    exact = jobs.reviews_per_category(spark, data_dir(SF)).toPandas()
    merged = exact.merge(approx, on="category", how="outer", indicator=True)
    assert (merged._merge == "both").all()
    for _, r in merged.iterrows():
        if r.n_reviews == 0:
            assert r.n_reviews_approx == 0
        assert abs(r.n_reviews_approx - r.n_reviews) <= 0.05 * r.n_reviews


def test_distinct_raters_within_five_percent(spark):
    approx = jobs.approx_distinct_raters_per_movie(spark, data_dir(LARGE)).toPandas()
    valid = valid_ratings(Tables(spark, data_dir(LARGE)).ratings)
    truth = (valid.groupBy("movie_id").agg(F.count("rating").alias("n"),
                                           F.count_distinct("user_id").alias("users")).toPandas())
    merged = truth.merge(approx, on="movie_id")
    assert len(merged) == len(truth) == len(approx)
    assert (merged.n == merged.n_ratings).all()
    assert ((merged.n_users_approx - merged.users).abs() <= 0.05 * merged.users).all()


def test_quantile_positions(spark):
    approx = jobs.approx_rating_quantiles_per_movie(spark, data_dir(SF)).toPandas().set_index("movie_id")
    values = valid_ratings(Tables(spark, data_dir(SF)).ratings).select("movie_id", "rating").toPandas()
    for movie, group in values.groupby("movie_id"):
        ordered = sorted(group.rating)
        n = len(ordered)
        row = approx.loc[movie]
        assert row.n_ratings == n
        for value, q in ((row["median"], 0.5), (row["p90"], 0.9)):
            positions = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_frequent_words_thresholds(spark):
    approx = jobs.approx_frequent_words(spark, data_dir(SF)).toPandas().set_index("word")
    tokens = jobs.review_tokens(spark, data_dir(SF)).toPandas()
    exact = tokens[tokens.review_id.notna()].word.value_counts()
    for word, f in exact.items():
        if f > 1.05 * 500:
            assert word in approx.index
        if f < 0.95 * 500:
            assert word not in approx.index
    for word, row in approx.iterrows():
        assert abs(row.frequency_approx - exact[word]) <= 0.05 * exact[word]
    assert isinstance(approx, pd.DataFrame)
