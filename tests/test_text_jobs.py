"""Reports straight from text files. All lines are made up for the tests."""

import os
import tempfile

from reelvox import jobs
from reelvox.__main__ import main
from reelvox.plans import text_jobs
from tests.conftest import data_dir

MOVIES = ["7, Alder (1990), Drama|War", "8, Birch, Ash and Elm (1991), Comedy", "9, , Drama", "7, Alder (1989), War"]
USERS = ["1, F, 18, 3, 00100", "2, M, 51, 3, 00100", "3, M, old, 3, 00100"]
RATINGS = (["1, 7, 4.0, 100", "2, 7, 5, 101", "3, 7, 4,5, 102", "1, 8, oops, 103"],
           ["3, 8, 3.0, 104", "2, 9, 1.0, 105", "1, 404, 2.0, 106"])

REPORTS = {
    ("movie", "Alder (1990)", "AverageRating: 4.33 (TotalRatings: 3)"),
    ("movie", "Birch", "AverageRating: 3.00 (TotalRatings: 1)"),
    ("movie", "", "AverageRating: 1.00 (TotalRatings: 1)"),
    ("movie", "Unknown", "AverageRating: 2.00 (TotalRatings: 1)"),
    ("movie", "Alder (1990) is the highest rated movie with an average rating of 4.33 among movies with at least 3 ratings", ""),
    ("genre", "Ash and Elm (1991), Comedy", "Average Rating: 3.00, Count: 1"),
    ("genre", "Drama", "Average Rating: 3.50, Count: 4"),
    ("genre", "War", "Average Rating: 4.33, Count: 3"),
    ("gender", "Alder (1990)", "Male: 4.50, Female: 4.00"),
    ("gender", "Birch", "Male: 3.00, Female: 0.00"),
    ("age_group", "Alder (1990)", "0-18: 4.00   18-35: NA   35-50: NA   50+: 5.00"),
    ("age_group", "Birch", "0-18: NA   18-35: NA   35-50: NA   50+: NA"),
}


def _write(folder, name, lines, end="\r\n"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(end.join(lines))  # no line break after the last line
    return path


def test_rating_reports_from_any_split_of_the_lines(spark):
    root = tempfile.mkdtemp(prefix="reelvox-test-")
    movies, users, out = _write(root, "movies.txt", MOVIES), _write(root, "users.txt", USERS), os.path.join(root, "out")
    os.mkdir(os.path.join(root, "ratings"))
    files = [_write(os.path.join(root, "ratings"), f"ratings_{i}.txt", lines) for i, lines in enumerate(RATINGS, 1)]
    whole = _write(root, "whole.txt", RATINGS[1] + RATINGS[0])
    for ratings in (files, os.path.dirname(files[0]), whole):  # each run replaces the one before
        found = text_jobs.rating_reports(spark, movies, users, ratings, out, min_ratings=3).collect()
        assert len(found) == len(REPORTS) and set(map(tuple, found)) == REPORTS
    assert {line.value for line in spark.read.text(os.path.join(out, "gender")).collect()} == {
        f"{key}\t{value}" for report, key, value in REPORTS if report == "gender"}


def test_rating_reports_from_the_command_line(spark, capsys):
    root = tempfile.mkdtemp(prefix="reelvox-test-")
    files = [_write(root, f"{name}.txt", lines) for name, lines in (("m", MOVIES), ("u", USERS), ("r1", RATINGS[0]), ("r2", RATINGS[1]))]
    main(["rating-reports", "--movies", files[0], "--users", files[1], "--ratings", *files[2:], "--out", os.path.join(root, "out"),
          "--min-ratings", "4"])
    assert "highest rated" not in capsys.readouterr().out
    assert spark.read.text(os.path.join(root, "out", "movie")).count() == 4


def test_review_reports(spark):
    root = tempfile.mkdtemp(prefix="reelvox-test-")
    reviews = _write(root, "reviews.txt", ["1;Phòng rất SẠCH, sạch!;CLEANLINESS;ROOMS;Positive", "1;Phòng rất SẠCH, sạch!;GENERAL;rooms;positive",
                                           "2;rất ồn;COMFORT;ROOMS;NEGATIVE", "3;;GENERAL;HOTEL;positive", "4;ổn;;HOTEL;neutral"], "\n")
    stopwords = _write(root, "stop.txt", ["rất", "rất", "phòng sạch"], "\n")
    found = text_jobs.review_reports(spark, reviews, stopwords, os.path.join(root, "out"), more_than=1)
    assert set(map(tuple, found.collect())) == {
        ("word", "sạch", 4), ("word", "phòng", 2), ("category", "CLEANLINESS", 1), ("category", "GENERAL", 1), ("category", "COMFORT", 1),
        ("category", None, 1), ("aspect", "ROOMS", 2), ("aspect", "rooms", 1), ("aspect", "HOTEL", 1), ("positive", "rooms", 2),
        ("negative", "rooms", 1)}


def test_later_jobs_leave_stored_tokens_alone(spark):
    tokens = jobs.prepare_review_tokens(spark, data_dir("sf0.001"))
    before = tokens.count()
    jobs.review_count_reports(spark, data_dir("sf0.001"))
    jobs.category_word_report(spark, data_dir("sf0.001"))
    assert tokens.count() == before > 0
