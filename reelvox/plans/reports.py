"""File-producing jobs: the rating reports, the review text and statistics jobs, and ingest.

Each report job overwrites its output, so a rerun leaves the same files; ingest keeps
every run apart. All return the written output read back, so what callers see is
what was stored.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvox.functions.formatting import two_decimals
from reelvox.functions.values import rating_problem
from reelvox.plans import ratings as R
from reelvox.plans import reviews as V
from reelvox.sources import delimited as D

BEST_MOVIE_MIN_RATINGS = 5


# --- rating reports ----------------------------------------------------------------------

def movie_rating_lines(ratings: DataFrame, movies: DataFrame,
                       min_ratings: int = BEST_MOVIE_MIN_RATINGS) -> DataFrame:
    """(key, value) rows: per movie 'AverageRating: A (TotalRatings: N)', plus the best-movie line."""
    summary = R.item_rating_summary(ratings, movies)
    per_movie = summary.select(
        F.col("title").alias("key"),
        F.format_string("AverageRating: %s (TotalRatings: %d)", two_decimals("avg_rating"),
                        F.col("n_ratings")).alias("value"))
    best = (R.best_rated_item(ratings, movies, min_ratings)
            .filter(F.col("title") != "")
            .select(F.format_string(
                "%s is the highest rated movie with an average rating of %s among movies with at "
                "least %d ratings", F.col("title"), two_decimals("avg_rating"),
                F.lit(min_ratings)).alias("key"),
                F.lit("").alias("value")))
    return per_movie.unionByName(best)


def genre_rating_lines(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(key, value) rows: per genre 'Average Rating: A, Count: N', ordered by genre."""
    return (R.genre_rating_summary(ratings, movies)
            .select(F.col("genre").alias("key"),
                    F.format_string("Average Rating: %s, Count: %d", two_decimals("avg_rating"),
                                    F.col("n_ratings")).alias("value"))
            .orderBy("key"))


def gender_rating_lines(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """(key, value) rows: per titled movie 'Male: A, Female: B'."""
    return R.rating_by_gender(ratings, movies, users).select(
        F.col("title").alias("key"),
        F.format_string("Male: %s, Female: %s", two_decimals("male_avg"),
                        two_decimals("female_avg")).alias("value"))


def age_group_rating_lines(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """(key, value) rows: per titled movie the four age-group means, NA when empty."""
    return R.rating_by_age_group(ratings, movies, users).select(
        F.col("title").alias("key"),
        F.format_string("0-18: %s   18-35: %s   35-50: %s   50+: %s",
                        *[two_decimals(c, "NA") for c in R.AGE_COLUMNS.values()]).alias("value"))


def write_and_reload_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    D.write_report(report, path)
    return D.read_report(spark, path)


# --- review jobs -------------------------------------------------------------------------

def prepare_review_tokens(spark: SparkSession, reviews: DataFrame, stopwords: DataFrame,
                          path: str) -> DataFrame:
    """Tokenise the reviews, store the token table as headerless CSV and reload it typed."""
    D.write_tokens(V.review_tokens(reviews, stopwords), path)
    return D.read_tokens(spark, path, typed=True)


def review_count_reports(spark: SparkSession, tokens_path: str, out_dir: str,
                         more_than: int = 500) -> DataFrame:
    """Frequent words and distinct reviews per category and per aspect, one folder each.

    Each report is stored as headerless ``key,count`` lines in descending count
    order; the three are returned as one (report, key, count) table.
    """
    tokens = D.read_tokens(spark, tokens_path, typed=True)
    reports = {
        "word": V.frequent_words(tokens, more_than).select(F.col("word").alias("key"),
                                                           F.col("frequency").alias("count")),
        "category": V.reviews_per_category(tokens).select(F.col("category").alias("key"),
                                                          F.col("n_reviews").alias("count")),
        "aspect": V.reviews_per_aspect(tokens).select(F.col("aspect").alias("key"),
                                                      F.col("n_reviews").alias("count")),
    }
    result = None
    for name, counts in reports.items():
        path = os.path.join(out_dir, f"{name}_count")
        D.write_key_counts(counts.orderBy(F.col("count").desc(), F.col("key").asc_nulls_first()), path)
        stored = (D.read_exact_csv(spark, path, "key STRING, count BIGINT")
                  .select(F.lit(name).alias("report"), "key", "count"))
        result = stored if result is None else result.unionByName(stored)
    return result


def aspect_sentiment_report(spark: SparkSession, reviews: DataFrame, out_dir: str) -> DataFrame:
    """The top positive and top negative aspect, each stored as a one-line ``aspect,count`` file."""
    result = None
    for sentiment in V.POLAR_SENTIMENTS:
        path = os.path.join(out_dir, f"top_{sentiment}")
        D.write_key_counts(V.top_aspect(reviews, sentiment), path)
        stored = (D.read_exact_csv(spark, path, "aspect STRING, n_opinions BIGINT")
                  .select(F.lit(sentiment).alias("sentiment"), "aspect", "n_opinions"))
        result = stored if result is None else result.unionByName(stored)
    return result


def category_word_report(spark: SparkSession, tokens_path: str, out_dir: str, k: int = 5) -> DataFrame:
    """Top positive, negative and related words per category, one CSV folder per list."""
    tokens = D.read_tokens(spark, tokens_path, typed=True)
    lists = {"positive": "positive", "negative": "negative", "related": None}
    result = None
    for name, sentiment in lists.items():
        path = os.path.join(out_dir, f"top_{name}_words")
        top = V.top_words_per_category(tokens, sentiment, k)
        D.write_key_counts(top.select("category", "word", "score", "word_rank"), path)
        stored = (D.read_exact_csv(spark, path, "category STRING, word STRING, score BIGINT, word_rank INT")
                  .select(F.lit(name).alias("list"), "category", "word", "score", "word_rank"))
        result = stored if result is None else result.unionByName(stored)
    return result


# --- ingest ------------------------------------------------------------------------------

RATINGS_LOADED = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, load STRING, file STRING"
QUARANTINED = "user_id BIGINT, movie_id BIGINT, raw_rating STRING, ts BIGINT, reason STRING, load STRING, file STRING"


def ingest_rating_files(spark: SparkSession, ratings: DataFrame, out_dir: str) -> DataFrame:
    """Load rating lines into a typed table and a quarantine of unusable ones; returns the table.

    Every run writes under an id of its own and lists its files last. Readers take
    each file from the latest run that lists it. So a file that is sent again,
    corrected or all invalid, replaces its earlier lines in both tables, and a run that
    was stopped leaves no trace in them.
    """
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    typed = R.valid_ratings(ratings).select("user_id", "movie_id", "rating", "ts", "file")
    bad = (ratings.withColumn("reason", rating_problem("rating")).filter(F.col("reason").isNotNull())
           .select("user_id", "movie_id", F.col("rating").alias("raw_rating"), "ts", "reason", "file"))
    for df, table in ((typed, "ratings"), (bad, "quarantine")):
        df.write.partitionBy("file").parquet(os.path.join(out_dir, table, f"load={load}"))
    ratings.select("file").distinct().write.parquet(os.path.join(out_dir, "loads", f"load={load}"))
    return ingested_ratings(spark, out_dir)


def _latest_loads(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    listed = spark.read.schema("file STRING, load STRING").parquet(os.path.join(out_dir, "loads"))
    latest = listed.groupBy("file").agg(F.max("load").alias("load"))
    rows = spark.read.schema(schema).parquet(os.path.join(out_dir, table))
    return rows.join(latest, ["load", "file"], "left_semi").select(*[c for c in rows.columns if c != "load"])


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid lines of every file, as last loaded."""
    return _latest_loads(spark, out_dir, "ratings", RATINGS_LOADED)


def quarantined_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The unusable lines of every file, as last loaded, with the reason."""
    return _latest_loads(spark, out_dir, "quarantine", QUARANTINED)
