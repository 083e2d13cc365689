"""The rating and review jobs from text files to reports, for callers without tables.

Each job takes the paths of its inputs and a folder for its output, and replaces what an
earlier run left there. The line formats are those of :mod:`reelvox.sources.delimited`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvox.plans import reports as P
from reelvox.sources import delimited as D


def rating_reports(spark: SparkSession, movies: str, users: str, ratings: str | list[str], out_dir: str,
                   min_ratings: int = P.BEST_MOVIE_MIN_RATINGS) -> DataFrame:
    """All four rating reports as (report, key, value), each stored as ``<out_dir>/<report>``.

    ``ratings`` is a folder of rating files or a list of them; how the lines are
    split over files does not matter. Users without a usable age count by gender only.
    """
    lines = D.as_ratings_table(D.read_rating_files(spark, ratings))
    catalogue = D.as_movies_table(D.read_movie_lines(spark, movies))
    profiles = D.as_users_table(D.read_user_lines(spark, users, any_age=True))
    reports = {
        "movie": P.movie_rating_lines(lines, catalogue, min_ratings),
        "genre": P.genre_rating_lines(lines, catalogue),
        "gender": P.gender_rating_lines(lines, catalogue, profiles),
        "age_group": P.age_group_rating_lines(lines, catalogue, profiles),
    }
    result = None
    for name, report in reports.items():
        stored = P.write_and_reload_report(spark, report, os.path.join(out_dir, name)).select(F.lit(name).alias("report"), "key", "value")
        result = stored if result is None else result.unionByName(stored)
    return result


def review_reports(spark: SparkSession, reviews: str, stopwords: str, out_dir: str, more_than: int = 500) -> DataFrame:
    """Word, category and aspect counts and the most praised and criticised aspect, as (report, key, count).

    The tokens are stored once as ``<out_dir>/tokens``; the counts read them from there.
    Each report is stored as ``key,count`` lines.
    """
    opinions = D.as_reviews_table(D.read_review_lines(spark, reviews))
    tokens = os.path.join(out_dir, "tokens")
    P.prepare_review_tokens(spark, opinions, D.read_stopword_lines(spark, stopwords), tokens)
    top = P.aspect_sentiment_report(spark, opinions, out_dir)
    return P.review_count_reports(spark, tokens, out_dir, more_than).unionByName(
        top.select(F.col("sentiment").alias("report"), F.col("aspect").alias("key"), F.col("n_opinions").alias("count")))
