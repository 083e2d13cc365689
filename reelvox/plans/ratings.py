"""Rating analytics: means and counts per movie, genre, gender and age group.

Every analysis starts from the valid rating lines: those whose rating, stripped
of code points up to U+0020, is a finite decimal number. Repeated lines all
count. Per-movie statistics are aggregated before any join, so the join with
the catalogue works on one row per movie rather than one row per rating, and
the hottest movie is pre-aggregated on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelvox.functions.values import (
    AGE_GROUP_LABELS,
    age_group,
    genre_tags,
    is_valid_rating,
    movie_id_text,
    rating_value,
    strip_edges,
    utc_date,
)
from reelvox.operators.aggregates import merged_mean, sum_and_count
from reelvox.operators.dimensions import (
    attach_profiles,
    attach_profiles_split,
    attach_titles,
    current_catalogue,
    current_profiles,
    keep_all_titled,
)
from reelvox.operators.ranking import top_k_per_group, top_one

UNKNOWN_TITLE = "Unknown"


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rating lines with the rating parsed to a double; other columns copied."""
    return (ratings.filter(is_valid_rating("rating"))
            .withColumn("rating", rating_value("rating")))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per genre tag occurrence of each catalogued movie."""
    return (current_catalogue(movies)
            .select("movie_id", F.explode(genre_tags("genres")).alias("genre")))


def user_age_groups(users: DataFrame) -> DataFrame:
    """Each user's age and upper-inclusive age group."""
    return current_profiles(users).select("user_id", "age", age_group("age").alias("age_group"))


def _rater_profiles(users: DataFrame) -> DataFrame:
    return current_profiles(users).select(
        "user_id",
        strip_edges("gender").alias("gender"),
        "age",
        age_group("age").alias("age_group"),
        "occupation",
    )


def rater_movie_sums(ratings: DataFrame) -> DataFrame:
    """Valid lines summed per (user, movie): (total, n).

    Analyses that join ratings to user profiles and then aggregate per movie
    join these sums instead of the lines: a user, however many lines they sent,
    brings at most one row per movie into the profile join.
    """
    return sum_and_count(valid_ratings(ratings), ["user_id", "movie_id"])


def _segment_mean(segment, label: str):
    hit = segment == label
    return F.sum(F.when(hit, F.col("total"))) / F.sum(F.when(hit, F.col("n")))


def ratings_with_user_profile(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Valid ratings of known users with the rater's stripped gender and age group."""
    lines = valid_ratings(ratings)
    return (attach_profiles_split(lines, _rater_profiles(users), ["gender", "age", "age_group"])
            .select("user_id", "movie_id", "rating", "ts", "file", "gender", "age", "age_group"))


def item_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count of valid ratings per movie id, with its title or 'Unknown'."""
    stats = (valid_ratings(ratings).groupBy("movie_id")
             .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings")))
    return (attach_titles(stats, current_catalogue(movies), UNKNOWN_TITLE)
            .select("movie_id", "title", "avg_rating", "n_ratings"))


def best_rated_item(ratings: DataFrame, movies: DataFrame, min_ratings: int = 5) -> DataFrame:
    """The movie with the highest positive mean among those with enough ratings."""
    summary = item_rating_summary(ratings, movies)
    eligible = summary.filter((F.col("n_ratings") >= min_ratings) & (F.col("avg_rating") > 0))
    return top_one(eligible, [F.col("avg_rating").desc(), movie_id_text("movie_id").asc()])


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Weighted mean and count per genre; each rating counts toward every tag of its movie.

    Ratings are summed per movie first; only those per-movie partial sums are
    joined with the genre bridge and merged per genre, never the raw lines.
    """
    per_movie = sum_and_count(valid_ratings(ratings), ["movie_id"])
    return merged_mean(per_movie.join(movie_genres(movies), "movie_id", "inner"), ["genre"])


def rating_by_gender(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Per titled catalogued movie: mean rating by 'M' and by 'F' users, 0.0 when none."""
    rated = attach_profiles(rater_movie_sums(ratings), _rater_profiles(users), ["gender"])
    means = rated.groupBy("movie_id").agg(
        _segment_mean(F.col("gender"), "M").alias("male_avg"),
        _segment_mean(F.col("gender"), "F").alias("female_avg"),
    )
    return (keep_all_titled(means, current_catalogue(movies))
            .select("movie_id", "title",
                    F.coalesce("male_avg", F.lit(0.0)).alias("male_avg"),
                    F.coalesce("female_avg", F.lit(0.0)).alias("female_avg")))


AGE_COLUMNS = dict(zip(AGE_GROUP_LABELS, ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")))


def rating_by_age_group(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Per titled catalogued movie: mean rating in each age group, null when empty."""
    rated = attach_profiles(rater_movie_sums(ratings), _rater_profiles(users), ["age_group"])
    means = rated.groupBy("movie_id").agg(*[
        _segment_mean(F.col("age_group"), label).alias(name) for label, name in AGE_COLUMNS.items()
    ])
    return (keep_all_titled(means, current_catalogue(movies))
            .select("movie_id", "title", *AGE_COLUMNS.values()))


def _per_movie_segment_sums(ratings: DataFrame, users: DataFrame, segment: str) -> DataFrame:
    """Partial sums per (movie, segment) over ratings of known users."""
    rated = attach_profiles(rater_movie_sums(ratings), _rater_profiles(users), [segment])
    return (rated.groupBy("movie_id", segment)
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))


def genre_gender_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Mean and count per genre and gender ('M' and 'F' only), catalogued movies, known users."""
    sums = _per_movie_segment_sums(ratings, users, "gender").filter(F.col("gender").isin("M", "F"))
    joined = sums.join(movie_genres(movies), "movie_id", "inner")
    return merged_mean(joined, ["genre", "gender"])


def genre_age_group_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Mean and count per genre and age group, catalogued movies, known users with an age."""
    sums = _per_movie_segment_sums(ratings, users, "age_group").filter(F.col("age_group").isNotNull())
    joined = sums.join(movie_genres(movies), "movie_id", "inner")
    return merged_mean(joined, ["genre", "age_group"])


def occupation_rating_summary(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Rating volume, mean and distinct raters per occupation (null is its own group)."""
    per_user = attach_profiles(sum_and_count(valid_ratings(ratings), ["user_id"]), _rater_profiles(users),
                               ["occupation"])
    return (per_user.groupBy("occupation")
            .agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("_t"),
                 F.count("user_id").alias("n_users"))
            .select("occupation", "n_ratings", (F.col("_t") / F.col("n_ratings")).alias("avg_rating"),
                    "n_users"))


def user_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per rater: valid ratings, mean, distinct movies, first and last event time."""
    valid = valid_ratings(ratings)
    per_pair = valid.groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias("total"), F.count("rating").alias("n"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return (per_pair.groupBy("user_id")
            .agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("_t"),
                 F.count("movie_id").alias("n_movies"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
            .select("user_id", "n_ratings", (F.col("_t") / F.col("n_ratings")).alias("avg_rating"),
                    "n_movies", "first_ts", "last_ts"))


def rating_histogram_per_movie(ratings: DataFrame) -> DataFrame:
    """Valid lines per movie and parsed rating value."""
    return valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def rating_spread_per_movie(ratings: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation and extremes per movie with two or more lines."""
    return (valid_ratings(ratings).groupBy("movie_id")
            .agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating"),
                 F.stddev_samp("rating").alias("stddev"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
            .filter(F.col("n_ratings") >= 2))


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with the most valid lines, with title and distinct raters."""
    per_pair = valid_ratings(ratings).groupBy("movie_id", "user_id").agg(F.count("rating").alias("n"))
    per_movie = per_pair.groupBy("movie_id").agg(F.sum("n").alias("n_ratings"),
                                                 F.count("user_id").alias("n_users"))
    order = [F.col("n_ratings").desc(), movie_id_text("movie_id").asc()]
    # A distributed top-k (TakeOrderedAndProject); only the k winners are numbered.
    ranked = (per_movie.orderBy(*order).limit(k)
              .withColumn("movie_rank", F.row_number().over(Window.orderBy(*order))))
    return (attach_titles(ranked, current_catalogue(movies), UNKNOWN_TITLE)
            .select(F.col("movie_rank").cast("int").alias("movie_rank"), "movie_id", "title",
                    "n_ratings", "n_users"))


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10,
                         min_ratings: int = 5) -> DataFrame:
    """Per genre, the k best-rated catalogued movies among those with enough ratings."""
    stats = (valid_ratings(ratings).groupBy("movie_id")
             .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings"))
             .filter(F.col("n_ratings") >= min_ratings))
    catalogue = current_catalogue(movies)
    tags = catalogue.select("movie_id", strip_edges("title").alias("title"),
                            F.explode(F.array_distinct(genre_tags("genres"))).alias("genre"))
    ranked = top_k_per_group(stats.join(tags, "movie_id", "inner"), ["genre"],
                             [F.col("avg_rating").desc(), movie_id_text("movie_id").asc()], k,
                             rank="movie_rank")
    return ranked.select("genre", F.col("movie_rank").cast("int").alias("movie_rank"), "movie_id",
                         "title", "avg_rating", "n_ratings")


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Valid lines, mean, active users and rated movies per UTC calendar month."""
    dated = (valid_ratings(ratings).filter(F.col("ts").isNotNull())
             .withColumn("month", F.date_format(utc_date("ts"), "yyyy-MM")))
    # One combining aggregate per distinct count; two in one would copy every line for each.
    per_user = sum_and_count(dated, ["month", "user_id"]).groupBy("month").agg(
        F.sum("n").alias("n_ratings"), F.sum("total").alias("_total"), F.count("user_id").alias("n_users"))
    per_movie = dated.select("month", "movie_id").distinct().groupBy("month").agg(F.count("movie_id").alias("n_movies"))
    return (per_user.join(per_movie, "month")
            .select("month", "n_ratings", (F.col("_total") / F.col("n_ratings")).alias("avg_rating"),
                    "n_users", "n_movies"))


def genre_rating_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per genre and UTC year of the event time, catalogued movies only."""
    dated = (valid_ratings(ratings).filter(F.col("ts").isNotNull())
             .withColumn("year", F.year(utc_date("ts"))))
    per_movie_year = sum_and_count(dated, ["movie_id", "year"])
    joined = per_movie_year.join(movie_genres(movies), "movie_id", "inner")
    return merged_mean(joined, ["genre", "year"]).select("genre", "year", "avg_rating", "n_ratings")


def rating_by_demographic_segment(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Mean and count per movie, gender and age group over ratings of known users."""
    rated = attach_profiles(rater_movie_sums(ratings), _rater_profiles(users), ["gender", "age_group"])
    return merged_mean(rated, ["movie_id", "gender", "age_group"])


def rating_trend_per_movie(ratings: DataFrame) -> DataFrame:
    """Mean and count of valid ratings per movie and UTC calendar quarter ('YYYY-Qn')."""
    dated = (valid_ratings(ratings).filter(F.col("ts").isNotNull())
             .withColumn("quarter", F.date_format(utc_date("ts"), "yyyy-'Q'q")))
    return (dated.groupBy("movie_id", "quarter")
            .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings")))


def genre_share_by_age_group(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Per age group, each genre's share of the group's genre-tagged valid ratings.

    Counts follow genre_age_group_ratings (a rating counts once per tag of its
    catalogued movie, known users with an age only); share divides by the
    group's total over all genres.
    """
    counts = genre_age_group_ratings(ratings, movies, users).select("genre", "age_group", "n_ratings")
    totals = counts.groupBy("age_group").agg(F.sum("n_ratings").alias("_total"))
    return (counts.join(totals, "age_group")
            .select("age_group", "genre", "n_ratings",
                    (F.col("n_ratings") / F.col("_total")).alias("share")))


def rater_retention_cohorts(ratings: DataFrame) -> DataFrame:
    """Per month of a user's first valid rating, how many of those users rate in each later month.

    Months are counted by the calendar from the cohort's own, which is month 0.
    """
    year, month = (part(utc_date("ts")) for part in (F.year, F.month))
    active = valid_ratings(ratings).filter(F.col("ts").isNotNull()).select("user_id", (12 * year + month - 1).alias("m")).distinct()
    joined = active.groupBy("user_id").agg(F.min("m").alias("joined"))
    counts = (active.join(joined, "user_id").groupBy("joined", (F.col("m") - F.col("joined")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # All users of a cohort are active in its own month.
    own = Window.partitionBy("joined")
    n_cohort = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(own)
    cohort = F.format_string("%04d-%02d", F.floor(F.col("joined") / 12), F.col("joined") % 12 + 1)
    return counts.withColumn("n_cohort", n_cohort).select(
        cohort.alias("cohort"), F.col("months_since").cast("int").alias("months_since"), "n_cohort", "n_active",
        (F.col("n_active") / F.col("n_cohort")).alias("retention"))
