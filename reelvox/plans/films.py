"""Films that the catalogue lists under several movie ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelvox.operators.aggregates import sum_and_count
from reelvox.operators.components import linked_groups
from reelvox.plans.ratings import valid_ratings


def title_key(title: str = "title") -> Column:
    """The title's words in lower case without 'the', so that 'Matrix, The' equals 'The Matrix'; null if none."""
    words = F.transform(F.regexp_extract_all(title, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), lambda word: F.lower(word))
    return F.nullif(F.array_join(F.array_remove(words, "the"), " "), F.lit(""))


def films(movies: DataFrame) -> DataFrame:
    """(movie_id, film_id): ids with a title in common, directly or through further ids, are one film."""
    return (linked_groups(movies.select("movie_id", title_key().alias("title_key")), "movie_id", "title_key")
            .withColumnRenamed("group", "film_id"))


def film_ratings_across_ids(ratings: DataFrame, movies: DataFrame, mapping_path: str) -> DataFrame:
    """(film_id, movie_ids, n_ratings, avg_rating) over all ids of each film, rated or not.

    The mapping from movie_id to film_id is left at ``mapping_path`` for other jobs. The
    result does not read it, so that a later run may replace it.
    """
    mapping = films(movies)
    mapping.write.mode("overwrite").parquet(mapping_path)
    return (mapping.join(sum_and_count(valid_ratings(ratings), ["movie_id"]), "movie_id", "left").groupBy("film_id")
            .agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating")))
