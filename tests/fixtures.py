"""Small hand-made tables covering edge cases the generated tables rarely hit.

All rows are made up for the tests.
"""

from reelvox.sources.tables import HOTEL_REVIEWS, MOVIES, RATINGS, STOPWORDS, USERS

# A repeated title, a repeated and a trailing tag, an unrated movie and one without genres.
MOVIE_ROWS = [
    (2, " Alder", "Drama|War"),
    (10, "Birch ", "Drama"),
    (30, "Birch", "Drama|Comedy|Comedy|"),
    (40, "Cedar", "Drama"),
    (50, "Dogwood", ""),
]

# Both sides of every age edge, and a gender that is neither M nor F.
USER_ROWS = [
    (1, "F", 18, "1", "00101"),
    (2, "M", 19, "1", "00102"),
    (3, " F", 35, "2", "00103"),
    (4, "M", 36, "2", "00104"),
    (5, "F", 50, "3", "00105"),
    (6, "M ", 51, "3", "00106"),
    (7, "X", 40, "4", "00107"),
]

# Two files; the second repeats a line of the first, has an unknown user, a bad
# rating and an unknown movie.
RATING_ROWS = [
    (1, 2, "3.0", 100, "r1"), (2, 2, "4.5", 101, "r1"), (3, 2, " 4", 102, "r1"),
    (4, 2, "5.0", 103, "r1"), (5, 2, "4.00", 104, "r1"), (6, 2, "3.5", 105, "r1"),
    (1, 10, "4.0", 106, "r1"),
    (1, 10, "4.0", 106, "r2"), (3, 10, "5.0", 107, "r2"), (7, 10, "3.0", 108, "r2"),
    (8, 10, "4.0", 109, "r2"), (2, 30, "5.0", 110, "r2"), (4, 30, "oops", 111, "r2"),
    (5, 50, "2.0", 112, "r2"), (6, 99, "1.0", 113, "r2"), (6, 40, "NaN", 114, "r2"),
    (6, 40, None, 115, "r2"), (6, 40, "4,5", 116, "r2"),
]

# Review id 1 repeats with two categories, id 5 is two spaces, the last row has no id.
REVIEW_ROWS = [
    (1, "Phòng SẠCH-đẹp, rất sạch!", "CLEANLINESS", "ROOMS", "Positive"),
    (1, "Phòng SẠCH-đẹp, rất sạch!", "GENERAL", "ROOMS", "positive"),
    (2, "Hôm qua phòng 101 ồn", "COMFORT", "ROOMS", "NEGATIVE"),
    (3, "10/10 !!!", "GENERAL", "HOTEL", "positive"),
    (4, None, "GENERAL", "HOTEL", "positive"),
    (5, "  ", "GENERAL", "HOTEL", "positive"),
    (6, "rất là", "GENERAL", "SERVICE", "negative"),
    (7, "wifi5g ổn…", "GENERAL", "HOTEL", "neutral"),
    (None, "phòng", "GENERAL", "HOTEL", "neutral"),
]

# A duplicate entry and a phrase that must not match a single word.
STOPWORD_ROWS = [("rất",), ("là",), ("là",), ("hôm qua",)]


def tables(spark):
    return {
        "movies": spark.createDataFrame(MOVIE_ROWS, MOVIES),
        "users": spark.createDataFrame(USER_ROWS, USERS),
        "ratings": spark.createDataFrame(RATING_ROWS, RATINGS),
        "hotel_reviews": spark.createDataFrame(REVIEW_ROWS, HOTEL_REVIEWS),
        "stopwords": spark.createDataFrame(STOPWORD_ROWS, STOPWORDS),
    }
