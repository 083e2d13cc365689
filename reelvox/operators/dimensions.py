"""Resolving repeated keys in dimension tables.

A catalogue or profile table may list an id twice. Joining ratings to such a
table would multiply the ratings, so every job first reduces it to one row per
id: the row that is greatest by the given columns, compared in order, with null
lower than any value. ``max`` over a struct does exactly that and, being an
ordinary aggregate, is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvox.functions.values import strip_edges
from reelvox.session import shuffle_partitions


def greatest_row_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (nulls lowest)."""
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order])


def current_catalogue(movies: DataFrame) -> DataFrame:
    """One catalogue row per movie id; the greatest (title, genres) wins."""
    return greatest_row_per_key(movies, "movie_id", ["title", "genres"])


def current_profiles(users: DataFrame) -> DataFrame:
    """One profile per user id; the greatest (gender, age, occupation, zip) wins."""
    return greatest_row_per_key(users, "user_id", ["gender", "age", "occupation", "zip"])


def attach_titles(per_movie: DataFrame, catalogue: DataFrame, default: str = "Unknown") -> DataFrame:
    """Add each movie's stripped catalogue title; uncatalogued or untitled ids get ``default``.

    ``per_movie`` holds one row per movie (statistics, not raw lines), so the
    join meets one row per movie on each side.
    """
    titles = catalogue.select("movie_id", strip_edges("title").alias("_title"))
    return (per_movie.join(titles, "movie_id", "left")
            .withColumn("title", F.coalesce("_title", F.lit(default))).drop("_title"))


def titled_movies(catalogue: DataFrame) -> DataFrame:
    """Catalogued movies whose stripped title is neither empty nor null, with that title."""
    return (catalogue.select("movie_id", strip_edges("title").alias("title"))
            .filter(F.col("title").isNotNull() & (F.col("title") != "")))


def keep_all_titled(per_movie: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every titled catalogued movie, rated or not, with its statistics (null when unrated)."""
    return titled_movies(catalogue).join(per_movie, "movie_id", "left")


def attach_profiles(lines: DataFrame, profiles: DataFrame, columns: list[str]) -> DataFrame:
    """Add profile columns to rating lines; lines of unknown users are dropped (inner join)."""
    return lines.join(profiles.select("user_id", *columns), "user_id", "inner")


def attach_profiles_split(lines: DataFrame, profiles: DataFrame, columns: list[str],
                          hot_share: float | None = None) -> DataFrame:
    """Per-line profile join that sends hot users through a broadcast join.

    A user is hot when it holds at least ``hot_share`` of all lines (by
    default one shuffle partition's fair share, 1 / spark.sql.shuffle.partitions).
    Shares sum to one, so there are at most 1 / hot_share hot users: their ids
    and profiles form a table with a proven size bound, which is broadcast, and
    their lines join it where they are, without a shuffle. Every other user
    holds less than one partition's share and goes through the ordinary
    shuffled join. Lines of unknown users are dropped, as in ``attach_profiles``.
    """
    spark = lines.sparkSession
    if hot_share is None:
        hot_share = 1.0 / shuffle_partitions(spark)
    threshold = lines.select(F.count(F.lit(1)) * F.lit(hot_share)).scalar()
    hot = (lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") >= threshold).select("user_id"))
    selected = profiles.select("user_id", *columns)
    hot_profiles = selected.join(F.broadcast(hot), "user_id", "left_semi")
    hot_lines = lines.join(F.broadcast(hot_profiles), "user_id", "inner")
    cold_lines = (lines.join(F.broadcast(hot), "user_id", "left_anti")
                  .join(selected, "user_id", "inner"))
    return hot_lines.unionByName(cold_lines)
