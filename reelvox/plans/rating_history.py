"""Ratings seen from their own time: what was known before, unusual days, and who will return.

All start from the events: valid lines with an event time, where a line sent
again with the same user, movie, rating and time counts once, whatever its file.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelvox.functions.values import genre_tags, utc_date
from reelvox.operators.dimensions import current_catalogue
from reelvox.plans.ratings import valid_ratings
from reelvox.session import shared_dir, shuffle_partitions


def rating_events(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, ts) of the valid lines with an event time, each once."""
    return (valid_ratings(ratings).filter(F.col("ts").isNotNull())
            .select("user_id", "movie_id", "rating", "ts").distinct())


# --- features -------------------------------------------------------------------------

# Histories longer than this are cut into days, so that no task sorts all of a popular movie's ratings.
LONG_HISTORY = 1_000_000
KEY_GROUPS = 65_536
ALL_DAYS = -1 << 40  # the span of a history that isn't cut


def with_span(lines: DataFrame, key: str, span: str, longest: int = LONG_HISTORY) -> DataFrame:
    """Add ``span``: the line's day where the history of its ``key`` may be longer than ``longest``, else ALL_DAYS.

    Lines are counted per group of keys, which takes no shuffle of keys. Keys that share
    a group with a long history are cut as well, which changes no sum.
    """
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    long = (lines.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > longest).select("_group", F.lit(True).alias("_long")))
    return (lines.withColumn("_group", group).join(F.broadcast(long), "_group", "left")
            .withColumn(span, F.when(F.col("_long"), F.floor(F.col("ts") / 86_400)).otherwise(F.lit(ALL_DAYS)))
            .drop("_group", "_long"))


def before_span(events: DataFrame, span: str, *key: str) -> DataFrame:
    """(*key, span, past): sum and number of the ratings before each day of the histories that are cut into days."""
    earlier = Window.partitionBy(*key).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    return (events.filter(F.col(span) != ALL_DAYS).groupBy(*key, span).agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
            .select(*key, span, F.struct(F.sum("_sum").over(earlier).alias("sum"), F.sum("_n").over(earlier).alias("n")).alias("past")))


def with_earlier_ratings(events: DataFrame, name: str, past: Column, *key: str) -> DataFrame:
    """Add ``name``_n and ``name``_avg: the ratings with the same ``key`` and a smaller ts, and those of ``past``."""
    earlier = Window.partitionBy(*key).orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    total = lambda before, so_far: F.coalesce(before, F.lit(0)) + F.coalesce(so_far, F.lit(0))
    return (events.withColumn("_sum", total(past["sum"], F.sum("rating").over(earlier)))
            .withColumn(f"{name}_n", total(past["n"], F.count("rating").over(earlier)))
            .withColumn(f"{name}_avg", F.try_divide("_sum", f"{name}_n")).drop("_sum"))


def rating_features_at_rating_time(ratings: DataFrame, movies: DataFrame, longest: int = LONG_HISTORY) -> DataFrame:
    """Each rating with what its user's and its movie's earlier ratings tell.

    A rating enters several histories: its movie's, its user's, and its user's
    taste for each genre of the movie. ``genre_avg`` is the mean over the genres
    of what the user gave them before, leaving out genres new to the user.

    Ratings are shuffled twice: to their movie, then to their user, where they are
    repeated per genre. Histories of more than ``longest`` ratings are cut into days,
    which get the sums of the days before by a join.
    """
    lines = valid_ratings(ratings).filter(F.col("ts").isNotNull()).select("user_id", "movie_id", "rating", "ts")
    lines = with_span(with_span(lines, "movie_id", "movie_span", longest), "user_id", "user_span", longest)
    genres = current_catalogue(movies).select("movie_id", "genres")
    # The user's ratings of all movies go by the empty tag, which no genre has.
    tags = F.explode(F.concat(F.array(F.lit("")), F.array_distinct(genre_tags("genres")))).alias("tag")

    events = lines.repartition("movie_id", "movie_span").distinct()
    cut = before_span(events, "movie_span", "movie_id").join(genres, "movie_id", "left")
    whole = genres.withColumn("movie_span", F.lit(ALL_DAYS))
    of_movie = (with_earlier_ratings(events.join(whole.unionByName(cut, allowMissingColumns=True), ["movie_id", "movie_span"], "left"),
                                     "movie", F.col("past"), "movie_id", "movie_span")
                .drop("movie_span", "past").repartition("user_id", "user_span"))

    tagged = (lines.filter(F.col("user_span") != ALL_DAYS).distinct().join(genres, "movie_id", "left")
              .select("user_id", "user_span", "rating", tags))
    cut = (before_span(tagged, "user_span", "user_id", "tag").groupBy("user_id", "user_span")
           .agg(F.map_from_entries(F.collect_list(F.struct("tag", "past"))).alias("pasts")))
    of_user = with_earlier_ratings(
        of_movie.join(cut, ["user_id", "user_span"], "left").select("*", tags).drop("genres"),
        "tag", F.col("pasts")[F.col("tag")], "user_id", "user_span", "tag")
    every = F.col("tag") == ""
    return (of_user.groupBy("user_id", "user_span", "movie_id", "ts", "rating")
            .agg(F.max(F.when(every, F.col("tag_n"))).alias("user_n"), F.max(F.when(every, F.col("tag_avg"))).alias("user_avg"),
                 F.max("movie_n").alias("movie_n"), F.max("movie_avg").alias("movie_avg"),
                 F.avg(F.when(~every, F.col("tag_avg"))).alias("genre_avg"))
            .select("user_id", "movie_id", "ts", "rating", "user_n", "user_avg", "movie_n", "movie_avg", "genre_avg"))


# --- bursts ---------------------------------------------------------------------------

def rating_bursts(ratings: DataFrame, least_users: int = 5, times_usual: int = 5, usual_days: int = 28) -> DataFrame:
    """Days on which a movie drew ``times_usual`` times as many users as on the ``usual_days`` days before.

    Movies in their first ``usual_days`` days are left out, since new movies
    always draw many. Windows run over one row per movie and day.
    """
    daily = (rating_events(ratings).groupBy("movie_id", utc_date("ts").alias("day"), "user_id")
             .agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))
             .groupBy("movie_id", "day")
             .agg(F.count("user_id").alias("n_users"), F.sum("total").alias("total"), F.sum("n").alias("n")))
    by_day = Window.partitionBy("movie_id").orderBy(F.unix_date("day"))
    before = by_day.rangeBetween(Window.unboundedPreceding, -1)
    recent = F.coalesce(F.sum("n_users").over(by_day.rangeBetween(-usual_days, -1)), F.lit(0))
    return (daily.withColumn("recent", recent).withColumn("first_day", F.min("day").over(before))
            .withColumn("avg_before", F.sum("total").over(before) / F.sum("n").over(before))
            .filter((F.col("n_users") >= least_users) & (usual_days * F.col("n_users") >= times_usual * F.col("recent"))
                    & (F.date_diff("day", "first_day") >= usual_days))
            .select("movie_id", "day", "n_users", (F.col("recent") / usual_days).alias("usual_users"),
                    (F.col("total") / F.col("n")).alias("avg_rating"), "avg_before"))


# --- users who return -----------------------------------------------------------------

RETURN_FEATURES = ("days_since_last", "days_since_first", "active_days", "active_last_month", "active_last_quarter",
                   "active_last_year")


def rater_activity(ratings: DataFrame, cutoffs: list[date], horizon: int) -> DataFrame:
    """Per cutoff and user active before it: how they were active until then, and whether they rate
    again within ``horizon`` days from it.

    Most users have few lines a day, so aggregating before the shuffle would only fill the memory of
    the tasks that read: the lines go to their users first, in one shuffle for both aggregates.
    """
    active = (valid_ratings(ratings).filter(F.col("ts").isNotNull()).select("user_id", utc_date("ts").alias("day"))
              .repartition(shuffle_partitions(ratings.sparkSession), "user_id").distinct())
    ago = F.date_diff("cutoff", "day")  # from 1: before the cutoff
    days_within = lambda days: F.log1p(F.count(F.when(ago.between(1, days), 1)))
    return (active.withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs)))).filter(ago > -horizon)
            .groupBy("cutoff", "user_id")
            .agg(F.log(F.min(F.when(ago > 0, ago))).alias("days_since_last"), F.log(F.max(F.when(ago > 0, ago))).alias("days_since_first"),
                 F.log1p(F.count(F.when(ago > 0, 1))).alias("active_days"), days_within(31).alias("active_last_month"),
                 days_within(92).alias("active_last_quarter"), days_within(365).alias("active_last_year"),
                 F.max(ago <= 0).alias("returned"))
            .filter(F.col("days_since_last").isNotNull()))


def rater_return_forecast(ratings: DataFrame, cutoff: date = date(2025, 10, 1), horizon: int = 92,
                          model_path: str | None = None) -> DataFrame:
    """(user_id, return_prob, returned): the chance that a user rates again within ``horizon`` days.

    A logistic regression learns from what users did after four earlier cutoffs,
    ``horizon`` days apart, the last of which ends at ``cutoff``: nothing from
    ``cutoff`` on is seen. It is saved to ``model_path``.
    """
    shared_dir(ratings.sparkSession)
    earlier = [date.fromordinal(cutoff.toordinal() - i * horizon) for i in range(1, 5)]
    activity = rater_activity(ratings, [cutoff, *earlier], horizon).checkpoint()
    label = F.col("returned").cast("double").alias("label")
    # One row of each outcome keeps the model defined where the history is too short to hold both.
    both = ratings.sparkSession.range(2).select(*[F.lit(0.0).alias(c) for c in RETURN_FEATURES], F.col("id").cast("double").alias("label"))
    known = activity.filter(F.col("cutoff") < F.lit(cutoff)).select(*RETURN_FEATURES, label).unionByName(both)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(RETURN_FEATURES), outputCol="features"),
                             LogisticRegression(regParam=1e-4)]).fit(known)
    if model_path:
        model.write().overwrite().save(model_path)
    return (model.transform(activity.filter(F.col("cutoff") == F.lit(cutoff)))
            .select("user_id", vector_to_array("probability")[1].alias("return_prob"), "returned"))
