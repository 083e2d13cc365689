"""Text formats: exact round trips and the parsing rules of each line format.

Lines below are made up for the tests.
"""

import os
import tempfile

import pytest

from reelvox.plans.reviews import review_tokens
from reelvox.sources import delimited as D
from reelvox.sources.tables import HOTEL_REVIEWS, Tables
from tests.conftest import data_dir


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="reelvox-test-")


def _write(path: str, data: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)
    return path


def test_movie_lines_split_at_first_two_commas(spark, folder):
    _write(os.path.join(folder, "m", "movies.txt"),
           b"1, Harbor, The (1987), Drama|War\r\n2,\tAlder , Comedy\r\n3, Birch")
    rows = [tuple(r) for r in D.read_movie_lines(spark, os.path.join(folder, "m")).collect()]
    assert sorted(rows, key=str) == sorted([("1", "Harbor", "The (1987), Drama|War"),
                                            ("2", "Alder", "Comedy"), ("3", "Birch", None)], key=str)


def test_rating_files_use_four_fields_and_keep_file_names(spark, folder):
    root = os.path.join(folder, "r")
    _write(os.path.join(root, "file=ratings_a.txt", "part.txt"), b"1, 2, 4,5, 100\r\n3, 4, , 101")
    _write(os.path.join(root, "file=ratings_b.txt", "part.txt"), b"5, 6,  3.5 , \r\n")
    rows = sorted(tuple(r) for r in D.read_rating_files(spark, root).collect())
    assert rows == [("1", "2", "4", "5", "ratings_a.txt"), ("3", "4", "", "101", "ratings_a.txt"),
                    ("5", "6", "3.5", "", "ratings_b.txt")]


def test_user_lines_drop_unusable_ages(spark, folder):
    _write(os.path.join(folder, "u", "users.txt"),
           b"1, F, 25, 3, 00123\r\n2, M, , 4, 1\r\n3,  F , 4.5, 1, 2\r\n4, M , 150, , \r\n")
    rows = sorted(tuple(r) for r in D.read_user_lines(spark, os.path.join(folder, "u")).collect())
    assert rows == [("1", "F", 25, "3", "00123"), ("4", "M", 150, "", "")]


def test_review_lines_split_without_quoting(spark, folder):
    _write(os.path.join(folder, "v", "reviews.txt"),
           "7;rất đẹp; sạch;GENERAL;ROOMS;positive\n8;;GENERAL;HOTEL\n".encode("utf-8"))
    rows = sorted(tuple(r) for r in D.read_review_lines(spark, os.path.join(folder, "v")).collect())
    assert rows == [("7", "rất đẹp", " sạch", "GENERAL", "ROOMS"), ("8", None, "GENERAL", "HOTEL", None)]


def test_review_line_round_trip_flattens_line_breaks(spark, folder):
    # Made-up review text with line breaks and a separator inside.
    df = spark.createDataFrame([(1, "a\r\nb", "C", "A", "positive"), (2, None, None, "A", "x")],
                               HOTEL_REVIEWS)
    D.write_review_lines(df, os.path.join(folder, "v"))
    rows = sorted(tuple(r) for r in D.read_review_lines(spark, os.path.join(folder, "v")).collect())
    assert rows == [("1", "a  b", "C", "A", "positive"), ("2", None, None, "A", "x")]


def test_stopwords_survive_exactly(spark, folder):
    stop = spark.createDataFrame([("ghâ ",), ("Quồm",), ("nếo ơt",), ("là",), ("là",)], "word STRING")
    D.write_stopword_lines(stop, os.path.join(folder, "s"))
    back = D.read_stopword_lines(spark, os.path.join(folder, "s"))
    assert sorted(r.word for r in back.collect()) == sorted(r.word for r in stop.collect())


def test_token_table_round_trip_is_exact(spark, folder):
    # Made-up tokens with padded, empty, null, quoted and separator-holding values.
    rows = [(1, "a", "GENERAL", "ROOMS", "positive "), (None, "b", None, "", "x,y"),
            (3, "c", ' "q" ', "  ", None)]
    df = spark.createDataFrame(rows, "review_id BIGINT, word STRING, category STRING, "
                                     "aspect STRING, sentiment STRING")
    D.write_tokens(df, os.path.join(folder, "t"))
    back = [tuple(r) for r in D.read_tokens(spark, os.path.join(folder, "t"), typed=True).collect()]
    assert sorted(back, key=repr) == sorted(rows, key=repr)


def test_token_table_round_trip_on_odd_rows(spark, folder):
    t = Tables(spark, data_dir("odd"))
    tokens = review_tokens(t.hotel_reviews, t.stopwords)
    D.write_tokens(tokens, os.path.join(folder, "t"))
    back = D.read_tokens(spark, os.path.join(folder, "t"), typed=True)
    assert tokens.exceptAll(back).count() == 0 and back.exceptAll(tokens).count() == 0


def test_report_lines_split_at_last_tab(spark, folder):
    report = spark.createDataFrame([("A title", "AverageRating: 4.00 (TotalRatings: 2)"),
                                    ("Best line", "")], "key STRING, value STRING")
    D.write_report(report, os.path.join(folder, "rep"))
    back = sorted(tuple(r) for r in D.read_report(spark, os.path.join(folder, "rep")).collect())
    assert back == [("A title", "AverageRating: 4.00 (TotalRatings: 2)"), ("Best line", "")]


def test_reports_from_text_files_match_the_tables(spark, folder):
    from pyspark.sql import functions as F

    from reelvox.plans import reports as P

    t = Tables(spark, data_dir("sf0.001"))
    # Titles with commas shift into genres when read back from text, as the line format
    # intends; keep them out so both paths see the same catalogue.
    movies = t.movies.filter(~F.coalesce(F.col("title").contains(","), F.lit(False)))
    ratings = t.ratings.filter(~F.coalesce(F.col("rating").contains(","), F.lit(False)))
    D.write_movie_lines(movies, os.path.join(folder, "movies"))
    D.write_rating_files(ratings, os.path.join(folder, "ratings"))
    text_movies = D.as_movies_table(D.read_movie_lines(spark, os.path.join(folder, "movies")))
    text_ratings = D.as_ratings_table(D.read_rating_files(spark, os.path.join(folder, "ratings")))
    from_text = P.movie_rating_lines(text_ratings, text_movies)
    from_tables = P.movie_rating_lines(ratings, movies)
    assert from_text.exceptAll(from_tables).count() == 0
    assert from_tables.exceptAll(from_text).count() == 0


def test_plain_rating_files(spark, tmp_path):
    (tmp_path / "ratings_1.txt").write_text("1, 10, 4.0, 100\r\n2, 10, 3.5, 200")
    (tmp_path / "ratings 2+3.txt").write_text("1, 11, 5.0, 300\n")
    first, second = ("1", "10", "4.0", "100", "ratings_1.txt"), ("2", "10", "3.5", "200", "ratings_1.txt")
    third = ("1", "11", "5.0", "300", "ratings 2+3.txt")
    rows = lambda paths: sorted(map(tuple, D.read_rating_files(spark, paths).collect()))
    assert rows(str(tmp_path)) == sorted([first, second, third])
    assert rows(str(tmp_path / "ratings_1.txt")) == [first, second]
    assert rows([str(tmp_path / name) for name in ("ratings_1.txt", "ratings 2+3.txt")]) == sorted([first, second, third])
