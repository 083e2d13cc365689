"""Features, bursts and forecasts from dated ratings, on small tables made up for the tests."""

from datetime import date
from random import Random

import pytest

from reelvox.plans.rating_history import rater_activity, rater_return_forecast, rating_bursts, rating_features_at_rating_time
from reelvox.sources.tables import MOVIES, RATINGS

DAY = 86_400


def test_features_know_only_earlier_ratings(spark):
    movies = spark.createDataFrame([(1, "A", "War|Drama|War"), (2, "B", "Drama"), (3, "C", None)], MOVIES)
    rows = [(7, 1, "4", 10, "a"), (7, 1, " 4.0", 10, "b"), (7, 2, "2", 10, "a"), (7, 1, "1", DAY + 5, "a"), (7, 3, "5", DAY + 6, "a"),
            (8, 1, "3", DAY + 5, "a"), (8, 9, "NaN", 3, "a"), (8, 9, "2", None, "a"), (8, 9, "2", -5, "a")]
    found = rating_features_at_rating_time(spark.createDataFrame(rows, RATINGS), movies)
    expected = {
        (7, 1, 10, 4.0, 0, None, 0, None, None), (7, 2, 10, 2.0, 0, None, 0, None, None),
        # War: 4; Drama: the mean of 4 and 2.
        (7, 1, DAY + 5, 1.0, 2, 3.0, 1, 4.0, 3.5), (8, 1, DAY + 5, 3.0, 1, 2.0, 1, 4.0, None),
        (7, 3, DAY + 6, 5.0, 3, 7 / 3, 0, None, None), (8, 9, -5, 2.0, 0, None, 0, None, None)}
    assert {tuple(r) for r in found.collect()} == expected
    earlier = [r for r in rows if r[3] is not None and r[3] < DAY + 5]
    assert {tuple(r) for r in rating_features_at_rating_time(spark.createDataFrame(earlier, RATINGS), movies).collect()} < expected


def test_features_are_the_same_with_histories_cut_into_days(spark):
    draw = Random(5)
    rows = [(draw.randrange(6), draw.randrange(8), str(draw.randint(1, 5)), draw.randrange(-2 * DAY, 6 * DAY, DAY // 4), "f") for _ in range(400)]
    ratings = spark.createDataFrame(rows, RATINGS)
    movies = spark.createDataFrame([(m, "A", ["War|Drama", "Drama", None, "War"][m % 4]) for m in range(7)], MOVIES)
    rounded = lambda found: sorted(tuple(-1 if v is None else round(v, 9) for v in r) for r in found.collect())
    whole = rounded(rating_features_at_rating_time(ratings, movies))
    assert len(whole) == len({(u, m, r, t) for u, m, r, t, _ in rows})
    assert rounded(rating_features_at_rating_time(ratings, movies, longest=70)) == whole
    assert rounded(rating_features_at_rating_time(ratings, movies, longest=0)) == whole


def test_features_shuffle_ratings_once_per_owner(spark):
    """Not once per genre: the tags are repeated after the last shuffle of the ratings."""
    ratings = spark.createDataFrame([(7, 1, "4", 10, "a")], RATINGS)
    movies = spark.createDataFrame([(1, "A", "War|Drama")], MOVIES)
    plan = rating_features_at_rating_time(ratings, movies)._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("Generate explode")]
    assert "Exchange" not in above


def test_bursts_at_their_limits(spark):
    crowd = lambda movie, day, n, rating="1": [(u, movie, rating, day * DAY + u, "f") for u in range(n)]
    rows = (crowd(1, 0, 1, "5") + crowd(1, 28, 5) + crowd(1, 28, 5)  # 28 days old: one user on the 28 days before
            + crowd(2, 0, 1) + crowd(2, 27, 9)  # too new
            + crowd(3, 0, 1) + crowd(3, 40, 4)  # too few
            + crowd(4, 0, 1) + crowd(4, 50, 28, "2") + crowd(4, 60, 5)  # exactly five times the usual
            + crowd(5, 0, 1) + crowd(5, 50, 29, "2") + crowd(5, 60, 5))  # just below
    found = {tuple(r) for r in rating_bursts(spark.createDataFrame(rows, RATINGS)).collect()}
    day = lambda n: date.fromordinal(date(1970, 1, 1).toordinal() + n)
    assert {r for r in found if r[0] != 5 and r[1] != day(50)} == {
        (1, day(28), 5, 1 / 28, 1.0, 5.0), (4, day(60), 5, 1.0, 1.0, (1 + 2 * 28) / 29)}
    assert {r[:2] for r in found} == {(1, day(28)), (4, day(50)), (4, day(60)), (5, day(50))}


def test_forecast_learns_who_returns_without_seeing_it(spark, tmp_path):
    start, draw = date(2025, 10, 1).toordinal() - date(1970, 1, 1).toordinal(), Random(3)
    rows = []
    for user in range(300):
        last = start + 91 if user % 2 else start - 300  # odd users go on, even ones left long ago
        rows += [(user, 5, "3", draw.randrange(start - 900, last) * DAY, "f") for _ in range(40)]
        rows.append((user, 5, "3", (start - 301) * DAY, "f"))
    rows.append((999, 5, "3", start * DAY, "f"))  # new: nothing known before
    ratings = spark.createDataFrame(rows, RATINGS)
    found = {r.user_id: r for r in rater_return_forecast(ratings, model_path=str(tmp_path / "model")).collect()}
    assert sorted(found) == list(range(300)) and (tmp_path / "model").exists()
    for user, row in found.items():
        assert row.returned == any(r[0] == user and r[3] >= start * DAY for r in rows)
    chances = {True: [], False: []}
    for row in found.values():
        chances[row.returned].append(row.return_prob)
    pairs = [(a > b) + (a == b) / 2 for a in chances[True] for b in chances[False]]
    assert sum(pairs) / len(pairs) > 0.9
    share = len(chances[True]) / 300
    assert sum((r.return_prob - r.returned) ** 2 for r in found.values()) / 300 < share * (1 - share) / 2
    past = rater_return_forecast(ratings.filter(f"ts < {start * DAY}")).collect()
    assert {r.user_id: pytest.approx(r.return_prob) for r in past} == {u: r.return_prob for u, r in found.items()}


def test_activity_goes_to_its_users_before_it_is_aggregated(spark):
    ratings = spark.createDataFrame([(1, 5, "3", 10 * DAY, "f")], RATINGS)
    plan = rater_activity(ratings, [date(1970, 3, 1)], 92)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_forecast_without_any_history(spark):
    one = spark.createDataFrame([(1, 5, "3", (date(2025, 9, 30).toordinal() - date(1970, 1, 1).toordinal()) * DAY, "f")], RATINGS)
    assert 0 <= rater_return_forecast(one).first().return_prob <= 1
    assert rater_return_forecast(one.limit(0)).count() == 0
