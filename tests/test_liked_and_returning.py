"""Movie sets, word pairs, cohorts and posted opinions on small tables made up for the tests."""

from itertools import combinations
from math import log
from random import Random

from reelvox.plans import baskets, ratings, reviews
from reelvox.sources.tables import HOTEL_REVIEWS, RATINGS, REVIEW_POSTS

DAY = 86_400


def test_movie_sets_match_trying_every_set(spark):
    draw = Random(6)
    liked = {u: {m for m in range(1, 9) if draw.random() < (0.9 if m < 4 else 0.2)} for u in range(150)}
    rows = [(u, m, "4.0" if m in liked[u] else "3.5", 5, "f") for u in liked for m in range(1, 9)]
    rows += rows[:50] + [(0, 1, "oops", 9, "g"), (500, 77, "1", 5, "f"), (3, 2, "5", None, "a")]
    expected = {}
    users = len(liked) + 1
    holders = lambda items: sum(set(items) <= held for held in liked.values())
    for size in range(2, 9):
        for items in combinations(range(1, 9), size):
            n = holders(items)
            if 100 * n >= 3 * users:
                for item in items:
                    others = tuple(i for i in items if i != item)
                    confidence = n / holders(others)
                    expected[others, item] = (n, round(confidence, 9), round(confidence / (holders([item]) / users), 9))
    assert max(len(others) for others, _ in expected) >= 4
    found = baskets.movies_liked_together(spark.createDataFrame(rows, RATINGS), least_percent=3).collect()
    assert {(tuple(r.liked_ids), r.also_liked_id): (r.n_users, round(r.confidence, 9), round(r.lift, 9)) for r in found} == expected
    assert len(found) == len(expected)


def test_no_users_like_nothing(spark):
    assert baskets.movies_liked_together(spark.createDataFrame([], RATINGS)).count() == 0


def test_word_pairs_stay_within_a_text(spark):
    texts = [(1, "khách sạn, khách sạn"), (2, "sạn sạn sạn"), (3, "khách"), (None, "khách sạn"), (4, None), (5, " ")]
    table = spark.createDataFrame([(i, t, "GENERAL", "HOTEL", "positive") for i, t in texts], HOTEL_REVIEWS)
    found = {(r.first_word, r.second_word): (r.n_pairs, round(r.score, 9))
             for r in reviews.two_syllable_words(table, min_count=2).collect()}
    # Eight words: three times "khách", five times "sạn".
    assert found == {("khách", "sạn"): (2, round(log(2 * 8 / (3 * 5)), 9)), ("sạn", "sạn"): (2, round(log(2 * 8 / 25), 9))}


def test_cohorts_over_a_gap_and_a_new_year(spark):
    december, january, march = (d * DAY for d in (17_866, 17_897, 17_956))  # 2018-12-01, 2019-01-01, 2019-03-01
    rows = [(1, 5, "4", december, "a"), (1, 6, "4", march, "a"), (1, 6, "4", march, "b"), (2, 5, "3", january - 1, "a"),
            (2, 5, "3", january, "a"), (3, 5, "NaN", december, "a"), (3, 5, "2", march + 5, "a"), (4, 5, "2", None, "a")]
    found = {tuple(r) for r in ratings.rater_retention_cohorts(spark.createDataFrame(rows, RATINGS)).collect()}
    assert found == {("2018-12", 0, 2, 2, 1.0), ("2018-12", 1, 2, 1, 0.5), ("2018-12", 3, 2, 1, 0.5), ("2019-03", 0, 1, 1, 1.0)}


def test_trend_is_null_after_a_missing_month(spark):
    january, february, april = (d * DAY for d in (17_897, 17_928, 17_987))
    opinions = [(1, "a", None, "ROOMS", "Positive"), (1, "a", None, "rooms", "negative"), (2, "b", None, "ROOMS", "positive"),
                (3, "c", None, "ROOMS", "NEGATIVE"), (3, " ", None, "ROOMS", "positive"), (4, "d", None, "ROOMS", "positive"),
                (2, "b", None, "ROOMS", "positive "), (2, "b", None, None, "negative")]
    posts = [(1, january, "a"), (1, january, "a"), (1, april, "b"), (2, february, "a"), (2, None, "b"), (3, april, "a"), (4, None, "a")]
    found = reviews.aspect_sentiment_trend(spark.createDataFrame(opinions, HOTEL_REVIEWS), spark.createDataFrame(posts, REVIEW_POSTS))
    assert {tuple(r) for r in found.collect()} == {
        ("rooms", "2019-01", 1, 1, 0.5, None), ("rooms", "2019-02", 1, 0, 1.0, 0.5), ("rooms", "2019-04", 0, 1, 0.0, None)}


def test_consistency_reaches_every_category(spark):
    rows = [(1, "a", "STAFF", "X", "Positive"), (1, "a", None, "X", "negative"), (1, "a", None, "X", "negative"),
            (2, "b", "STAFF", "X", "positive"), (2, "b", "STAFF", "X", None), (3, "c", None, "X", "neutral"),
            (4, " ", "STAFF", "X", "negative"), (None, "d", "STAFF", "X", "negative"), (5, "e", "OTHER", "X", None)]
    found = reviews.review_sentiment_consistency(spark.createDataFrame(rows, HOTEL_REVIEWS)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, "STAFF", True, 0.5), (1, None, True, 0.5), (2, "STAFF", False, 0.5), (3, None, False, 0.5), (5, "OTHER", False, 0.0)], key=str)
