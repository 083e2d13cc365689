"""Films under several ids and typical reviews, on small tables made up for the tests."""

from math import log, sqrt
from random import Random

from reelvox.operators.components import linked_groups
from reelvox.plans.films import film_ratings_across_ids
from reelvox.plans.typical_reviews import typical_reviews_per_aspect
from reelvox.sources.tables import HOTEL_REVIEWS, MOVIES, RATINGS


def test_groups_match_following_every_link(spark):
    draw = Random(1)
    ids = draw.sample(range(1000), 120)
    rows = [(i, f"chain {n // 2}") for n, i in enumerate(ids[:60])] + [(i, f"chain {(n + 1) // 2}") for n, i in enumerate(ids[:60])]
    rows += [(i, draw.choice("abcdefghijklmnopqrstuvwxyz")) for i in ids[60:] for _ in range(draw.choice([1, 1, 2]))]
    rows += [(5000 + i, "hot") for i in range(500)] + [(7000, None), (7001, None), (7002, "alone"), (5003, "hot")]
    group = {i: i for i, _ in rows}
    for _ in range(len(group)):
        low = {}
        for i, key in rows:
            low[key] = min(group[i], low.get(key, i))
        after = {i: min([group[i], *(low[k] for j, k in rows if j == i and k)]) for i in group} if group else {}
        if after == group:
            break
        group = after
    found = linked_groups(spark.createDataFrame(rows, "id long, key string"), "id", "key").collect()
    assert {r["id"]: r["group"] for r in found} == group and len(found) == len(group)


def test_films_are_rated_once_over_their_ids(spark, tmp_path):
    movies = [(9, "Matrix, The (1999)", None), (4, "THE  matrix 1999", None), (5, "The Matrix (2021)", None), (4, "Die Matrix (1999)", None),
              (6, "die matrix: 1999", None), (1, None, None), (2, "The", None), (3, "...", None), (2, "Élan", None), (8, "élan", None)]
    ratings = [(1, 9, "4", 1, "a"), (1, 9, "4", 1, "a"), (2, 6, " 1 ", 1, "a"), (2, 4, "x", 1, "a"), (2, 77, "5", 1, "a"), (3, 3, "2", None, "a")]
    path = str(tmp_path / "films")
    found = film_ratings_across_ids(spark.createDataFrame(ratings, RATINGS), spark.createDataFrame(movies, MOVIES), path)
    assert sorted(map(tuple, found.collect())) == [
        (1, [1], 0, None), (2, [2, 8], 0, None), (3, [3], 1, 2.0), (4, [4, 6, 9], 3, 3.0), (5, [5], 0, None)]
    assert {tuple(r) for r in spark.read.parquet(path).select("movie_id", "film_id").collect()} == {
        (1, 1), (2, 2), (8, 2), (3, 3), (4, 4), (6, 4), (9, 4), (5, 5)}


def test_typical_reviews_match_a_plain_computation(spark):
    said = {1: "a b c", 2: "a b", 3: "a c d", 4: "a", 5: "a b d e", 6: "b e"}
    labels = {1: ("ROOMS", "Positive"), 2: ("rooms", "positive"), 3: ("Rooms", "POSITIVE"), 4: ("rooms", "positive"),
              5: ("rooms", "positive"), 6: ("rooms", "neutral")}
    rows = [(i, text, "X", *labels[i]) for i, text in said.items()]
    rows += [(1, "a b c", "Y", "ROOMS", "positive"), (None, "z", "X", "rooms", "positive"), (2, "a b", "X", None, "positive")]
    reviews = spark.createDataFrame(rows, HOTEL_REVIEWS)
    tokens = reviews.selectExpr("review_id", "explode(split(review, ' ')) AS word", "category", "aspect", "sentiment")
    held = {i: text.split() for i, text in said.items()}
    weight = {w: log(6 / sum(w in words for words in held.values())) for w in "abcde"}
    unit = {i: {w: weight[w] / sqrt(sum(weight[v] ** 2 for v in words)) for w in words} for i, words in held.items()}
    total = {w: sum(unit[i].get(w, 0) for i in range(1, 6)) for w in "abcde"}
    length = sqrt(sum(t * t for t in total.values()))
    score = {i: round(sum(s * total[w] for w, s in unit[i].items()) / length, 6) for i in range(1, 6) if len(held[i]) <= 3}
    best = sorted(score, key=lambda i: (-score[i], i))[:3]
    found = typical_reviews_per_aspect(reviews, tokens, most_words=3).orderBy("review_rank").collect()
    assert [tuple(r) for r in found] == [("rooms", "positive", n, i, said[i], score[i]) for n, i in enumerate(best, 1)]
