"""Calendar columns are UTC dates in every session time zone."""

import pytest

from reelvox.plans import ratings as R
from reelvox.sources.tables import MOVIES, RATINGS


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_months_quarters_and_years(spark, zone):
    # The last second of 1999, the first of 2000, and one second before 1970.
    rows = [(1, 1, "4", 946684799, "f"), (1, 1, "2", 946684800, "f"), (2, 1, "3", -1, "f"), (2, 1, "5", None, "f")]
    ratings = spark.createDataFrame(rows, RATINGS)
    movies = spark.createDataFrame([(1, "m", "Drama")], MOVIES)
    months = {tuple(r) for r in R.monthly_rating_activity(ratings).collect()}
    assert months == {("1999-12", 1, 4.0, 1, 1), ("2000-01", 1, 2.0, 1, 1), ("1969-12", 1, 3.0, 1, 1)}
    assert {r.quarter for r in R.rating_trend_per_movie(ratings).collect()} == {"1999-Q4", "2000-Q1", "1969-Q4"}
    assert {r.year for r in R.genre_rating_by_year(ratings, movies).collect()} == {1999, 2000, 1969}
