"""Exact results on the hand-made edge-case tables."""

import pytest

from reelvox.functions.text import clean_text
from reelvox.plans import ratings as R
from reelvox.plans import reports as P
from reelvox.plans import reviews as V
from tests.fixtures import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_item_summary(t):
    got = rows(R.item_rating_summary(t["ratings"], t["movies"]), "movie_id", "title", "avg_rating", "n_ratings")
    assert got == [(2, "Alder", 4.0, 6), (10, "Birch", 4.0, 5), (30, "Birch", 5.0, 1),
                   (50, "Dogwood", 2.0, 1), (99, "Unknown", 1.0, 1)]


def test_best_item_tie_goes_to_first_id_as_text(t):
    got = rows(R.best_rated_item(t["ratings"], t["movies"]), "movie_id", "n_ratings")
    assert got == [(10, 5)]


def test_genre_means_are_weighted(t):
    got = {r.genre: (round(r.avg_rating, 4), r.n_ratings)
           for r in R.genre_rating_summary(t["ratings"], t["movies"]).collect()}
    assert got == {"Comedy": (5.0, 2), "Drama": (round(49 / 12, 4), 12), "War": (4.0, 6)}


def test_gender_means(t):
    got = {r.movie_id: (round(r.male_avg, 2), round(r.female_avg, 2))
           for r in R.rating_by_gender(t["ratings"], t["movies"], t["users"]).collect()}
    assert got == {2: (4.33, 3.67), 10: (0.0, 4.33), 30: (5.0, 0.0), 40: (0.0, 0.0), 50: (0.0, 2.0)}


def test_age_groups_are_upper_inclusive(t):
    got = {r.movie_id: tuple(None if v is None else round(v, 2) for v in r[2:])
           for r in R.rating_by_age_group(t["ratings"], t["movies"], t["users"]).collect()}
    assert got == {2: (3.0, 4.25, 4.5, 3.5), 10: (4.0, 5.0, 3.0, None),
                   30: (None, 5.0, None, None), 40: (None, None, None, None),
                   50: (None, None, 2.0, None)}


def test_reports_round_half_up_and_show_na(t):
    age = {r.key: r.value for r in P.age_group_rating_lines(t["ratings"], t["movies"], t["users"]).collect()}
    assert age["Alder"] == "0-18: 3.00   18-35: 4.25   35-50: 4.50   50+: 3.50"
    assert age["Cedar"] == "0-18: NA   18-35: NA   35-50: NA   50+: NA"
    movie = {r.key: r.value for r in P.movie_rating_lines(t["ratings"], t["movies"]).collect()}
    assert movie["Alder"] == "AverageRating: 4.00 (TotalRatings: 6)"
    assert ("Birch is the highest rated movie with an average rating of 4.00 among movies "
            "with at least 5 ratings") in movie
    genre = {r.key: r.value for r in P.genre_rating_lines(t["ratings"], t["movies"]).collect()}
    assert genre["Drama"] == "Average Rating: 4.08, Count: 12"


def test_nonempty_and_nonblank(t):
    assert V.nonempty_reviews(t["hotel_reviews"]).count() == 8
    assert V.nonblank_reviews(t["hotel_reviews"]).count() == 7


def test_tokens(t):
    tokens = V.review_tokens(t["hotel_reviews"], t["stopwords"])
    assert tokens.count() == 16
    assert rows(tokens.filter("review_id = 7"), "word") == [("g",), ("wifi",), ("ổn…",)]
    assert tokens.filter("review_id between 3 and 6").count() == 0


def test_word_and_review_counts(t):
    tokens = V.review_tokens(t["hotel_reviews"], t["stopwords"])
    assert rows(V.frequent_words(tokens, 2), "word", "frequency") == [("phòng", 3), ("sạch", 4)]
    assert rows(V.reviews_per_category(tokens), "category", "n_reviews") == [
        ("CLEANLINESS", 1), ("COMFORT", 1), ("GENERAL", 2)]
    assert rows(V.reviews_per_aspect(tokens), "aspect", "n_reviews") == [("HOTEL", 1), ("ROOMS", 2)]


def test_top_aspects(t):
    assert rows(V.top_positive_aspect(t["hotel_reviews"]), "aspect", "n_opinions") == [("rooms", 2)]
    assert rows(V.top_negative_aspect(t["hotel_reviews"]), "aspect", "n_opinions") == [("rooms", 1)]


def test_top_words(t):
    tokens = V.review_tokens(t["hotel_reviews"], t["stopwords"])
    pos = V.top_positive_words(tokens)
    for category in ("CLEANLINESS", "GENERAL"):
        got = rows(pos.filter(f"category = '{category}'"), "word_rank", "word", "score")
        assert got == [(1, "sạch", 2), (2, "phòng", 1), (3, "đẹp", 1)]
    neg = rows(V.top_negative_words(tokens), "category", "word", "score")
    assert neg == [("COMFORT", w, 1) for w in sorted(["hôm", "phòng", "qua", "ồn"])]
    related = rows(V.top_related_words(tokens).filter("category = 'GENERAL'"), "word_rank", "word")
    assert related == [(1, "sạch"), (2, "g"), (3, "phòng"), (4, "wifi"), (5, "đẹp")]


def test_cleaning_is_idempotent(t):
    cleaned = V.clean_review_text(t["hotel_reviews"])
    again = cleaned.select(clean_text("clean_review").alias("clean_review"))
    assert rows(cleaned, "clean_review") == rows(again, "clean_review")
