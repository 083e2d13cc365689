"""One entry point per analysis, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding ``movies``, ``users``, ``ratings``,
``hotel_reviews``, ``review_posts`` and ``stopwords`` as parquet (``<name>.parquet``). Each
function loads the tables it needs with their fixed schemas and returns the
result DataFrame without running it, so the caller decides whether to show,
count or write it. Jobs that write files put them below the session's shared
folder (see :mod:`reelvox.session`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelvox.operators.dimensions import current_catalogue, current_profiles
from reelvox.plans import baskets as B
from reelvox.plans import models as M
from reelvox.plans import rating_history as H
from reelvox.plans import rating_quality as Q
from reelvox.plans import ratings as R
from reelvox.plans import reports as P
from reelvox.plans import reviews as V
from reelvox.plans import similarity as S
from reelvox.plans import text_models as X
from reelvox.plans.films import film_ratings_across_ids as film_ratings
from reelvox.plans.typical_reviews import typical_reviews_per_aspect as typical_reviews
from reelvox.session import fresh_dir, job_dir, source_key
from reelvox.sources import delimited as D
from reelvox.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- rating analytics -------------------------------------------------------

def item_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.item_rating_summary(t.ratings, t.movies)


def best_rated_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.best_rated_item(t.ratings, t.movies)


def genre_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.genre_rating_summary(t.ratings, t.movies)


def rating_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.rating_by_gender(t.ratings, t.movies, t.users)


def rating_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.rating_by_age_group(t.ratings, t.movies, t.users)


def current_movie_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_catalogue(_t(spark, tables_dir).movies)


def current_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_profiles(_t(spark, tables_dir).users)


def movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.movie_genres(_t(spark, tables_dir).movies)


def user_age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_age_groups(_t(spark, tables_dir).users)


def ratings_with_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.ratings_with_user_profile(t.ratings, t.users)


def genre_gender_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.genre_gender_ratings(t.ratings, t.movies, t.users)


def genre_age_group_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.genre_age_group_ratings(t.ratings, t.movies, t.users)


def occupation_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.occupation_rating_summary(t.ratings, t.users)


def user_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_rating_summary(_t(spark, tables_dir).ratings)


def rating_histogram_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_histogram_per_movie(_t(spark, tables_dir).ratings)


def rating_spread_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_spread_per_movie(_t(spark, tables_dir).ratings)


def most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.most_rated_movies(t.ratings, t.movies)


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.top_movies_per_genre(t.ratings, t.movies)


def monthly_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_rating_activity(_t(spark, tables_dir).ratings)


def genre_rating_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.genre_rating_by_year(t.ratings, t.movies)


def rating_by_demographic_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.rating_by_demographic_segment(t.ratings, t.users)


# --- review text analytics ----------------------------------------------------------


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return V.review_tokens(t.hotel_reviews, t.stopwords)


def nonempty_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.nonempty_reviews(_t(spark, tables_dir).hotel_reviews)


def nonblank_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.nonblank_reviews(_t(spark, tables_dir).hotel_reviews)


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.clean_review_text(_t(spark, tables_dir).hotel_reviews)


def raw_review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.raw_review_tokens(_t(spark, tables_dir).hotel_reviews)


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tokens(spark, tables_dir)


def frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.frequent_words(_tokens(spark, tables_dir))


def reviews_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.reviews_per_category(_tokens(spark, tables_dir))


def reviews_per_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.reviews_per_aspect(_tokens(spark, tables_dir))


def top_positive_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.top_positive_aspect(_t(spark, tables_dir).hotel_reviews)


def top_negative_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.top_negative_aspect(_t(spark, tables_dir).hotel_reviews)


def top_positive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.top_positive_words(_tokens(spark, tables_dir))


def top_negative_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.top_negative_words(_tokens(spark, tables_dir))


def top_related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.top_related_words(_tokens(spark, tables_dir))


def sentiment_share_by_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.sentiment_share_by_aspect(_t(spark, tables_dir).hotel_reviews)


def category_aspect_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.category_aspect_matrix(_t(spark, tables_dir).hotel_reviews)


def review_label_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.review_label_quarantine(_t(spark, tables_dir).hotel_reviews)


def review_length_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.review_length_by_category(_t(spark, tables_dir).hotel_reviews)


def vocabulary_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.vocabulary_per_category(_tokens(spark, tables_dir))


def tfidf_top_words_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.tfidf_top_words_per_category(_tokens(spark, tables_dir))


def word_polarity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.word_polarity_scores(_tokens(spark, tables_dir))


def duplicate_opinion_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.duplicate_opinion_rows(_t(spark, tables_dir).hotel_reviews)


def approx_distinct_reviews_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.approx_distinct_reviews_per_category(_tokens(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.approx_frequent_words(_tokens(spark, tables_dir))


# --- rating-line quality ------------------------------------------------------------

def rating_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rating_quarantine(_t(spark, tables_dir).ratings)


def rating_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rating_file_audit(_t(spark, tables_dir).ratings)


def duplicate_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_rating_lines(_t(spark, tables_dir).ratings)


def late_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_rating_lines(_t(spark, tables_dir).ratings)


def current_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.current_user_ratings(_t(spark, tables_dir).ratings)


def unknown_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return Q.unknown_reference_audit(t.ratings, t.movies, t.users)


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_distinct_raters_per_movie(_t(spark, tables_dir).ratings)


def approx_rating_quantiles_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_rating_quantiles_per_movie(_t(spark, tables_dir).ratings)


# --- file-producing jobs ------------------------------------------------------------------

def _out(spark: SparkSession, tables_dir: str, job: str) -> str:
    return job_dir(spark, "jobs", source_key(tables_dir), job)


def movie_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.write_and_reload_report(spark, P.movie_rating_lines(t.ratings, t.movies),
                                     _out(spark, tables_dir, "movie_rating_report"))


def genre_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.write_and_reload_report(spark, P.genre_rating_lines(t.ratings, t.movies),
                                     _out(spark, tables_dir, "genre_rating_report"))


def gender_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.write_and_reload_report(spark, P.gender_rating_lines(t.ratings, t.movies, t.users),
                                     _out(spark, tables_dir, "gender_rating_report"))


def age_group_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.write_and_reload_report(spark, P.age_group_rating_lines(t.ratings, t.movies, t.users),
                                     _out(spark, tables_dir, "age_group_rating_report"))


def _store_tokens(spark: SparkSession, tables_dir: str) -> str:
    """Store the review tokens in a folder of this run, which no later job touches."""
    t = _t(spark, tables_dir)
    path = fresh_dir(spark, "jobs", source_key(tables_dir), "tokens")
    P.prepare_review_tokens(spark, t.hotel_reviews, t.stopwords, path)
    return path


def prepare_review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_tokens(spark, _store_tokens(spark, tables_dir), typed=True)


def review_count_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.review_count_reports(spark, _store_tokens(spark, tables_dir),
                                  _out(spark, tables_dir, "review_count_reports"))


def aspect_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.aspect_sentiment_report(spark, _t(spark, tables_dir).hotel_reviews,
                                     _out(spark, tables_dir, "aspect_sentiment_report"))


def category_word_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_word_report(spark, _store_tokens(spark, tables_dir),
                                  _out(spark, tables_dir, "category_word_report"))


def ingest_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ingest_rating_files(spark, _t(spark, tables_dir).ratings,
                                 _out(spark, tables_dir, "ingest_rating_files"))


# --- text-file round trips ---------------------------------------------------------------------

def movie_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_out(spark, tables_dir, "round_trip"), "movies")
    D.write_movie_lines(_t(spark, tables_dir).movies, path)
    return D.read_movie_lines(spark, path)


def rating_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_out(spark, tables_dir, "round_trip"), "ratings")
    D.write_rating_files(_t(spark, tables_dir).ratings, path)
    return D.read_rating_files(spark, path)


def user_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_out(spark, tables_dir, "round_trip"), "users")
    D.write_user_lines(_t(spark, tables_dir).users, path)
    return D.read_user_lines(spark, path)


def review_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_out(spark, tables_dir, "round_trip"), "reviews")
    D.write_review_lines(_t(spark, tables_dir).hotel_reviews, path)
    return D.read_review_lines(spark, path)


def stopword_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_out(spark, tables_dir, "round_trip"), "stopwords")
    D.write_stopword_lines(_t(spark, tables_dir).stopwords, path)
    return D.read_stopword_lines(spark, path)


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_out(spark, tables_dir, "round_trip"), "tokens")
    D.write_tokens(_tokens(spark, tables_dir), path)
    return D.read_tokens(spark, path)


# --- models ---------------------------------------------------------------------------------

def rating_bias_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rating_bias_model(_t(spark, tables_dir).ratings)


def movie_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.movie_similarity(_t(spark, tables_dir).ratings)


def als_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.als_rating_model(_t(spark, tables_dir).ratings,
                              os.path.join(_out(spark, tables_dir, "als_rating_model"), "model"))


def rating_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rating_model_comparison(_t(spark, tables_dir).ratings,
                                     os.path.join(_out(spark, tables_dir, "rating_model_comparison"), "model"))


def als_top_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return M.als_top_recommendations(
        t.ratings, t.movies,
        model_path=os.path.join(_out(spark, tables_dir, "als_top_recommendations"), "model"))


def user_taste_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return M.user_taste_clusters(t.ratings, t.movies, t.users)


def sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.sentiment_classifier(_t(spark, tables_dir).hotel_reviews,
                                  os.path.join(_out(spark, tables_dir, "sentiment_classifier"), "model"))


def review_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return X.review_topic_model(t.hotel_reviews, t.stopwords,
                                model_path=os.path.join(_out(spark, tables_dir, "review_topic_model"),
                                                        "model"))


# --- further analyses ------------------------------------------------------------------

def rating_trend_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_trend_per_movie(_t(spark, tables_dir).ratings)


def genre_share_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.genre_share_by_age_group(t.ratings, t.movies, t.users)


def aspect_sentiment_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.aspect_sentiment_by_category(_t(spark, tables_dir).hotel_reviews)


def two_syllable_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.two_syllable_words(_t(spark, tables_dir).hotel_reviews)


def aspect_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return V.aspect_sentiment_trend(t.hotel_reviews, t.review_posts)


def review_sentiment_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.review_sentiment_consistency(_t(spark, tables_dir).hotel_reviews)


def rater_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rater_retention_cohorts(_t(spark, tables_dir).ratings)


def movies_liked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.movies_liked_together(_t(spark, tables_dir).ratings)


def rating_features_at_rating_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.rating_features_at_rating_time(t.ratings, t.movies)


def rating_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.rating_bursts(_t(spark, tables_dir).ratings)


def rater_return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.rater_return_forecast(_t(spark, tables_dir).ratings,
                                   model_path=os.path.join(_out(spark, tables_dir, "rater_return_forecast"), "model"))


def film_ratings_across_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return film_ratings(t.ratings, t.movies, os.path.join(_out(spark, tables_dir, "film_ratings_across_ids"), "films"))


def typical_reviews_per_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return typical_reviews(t.hotel_reviews, V.review_tokens(t.hotel_reviews, t.stopwords))
