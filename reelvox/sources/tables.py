"""Fixed schemas of the input tables and a loader for a folder of parquet tables.

Every table is read with its declared schema, never an inferred one, so a
file with a drifting column type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("file", T.StringType()),
])

HOTEL_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("review", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("aspect", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

REVIEW_POSTS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("posted_at", T.LongType()),
    T.StructField("file", T.StringType()),
])

STOPWORDS = T.StructType([
    T.StructField("word", T.StringType()),
])

SCHEMAS = {
    "movies": MOVIES,
    "users": USERS,
    "ratings": RATINGS,
    "hotel_reviews": HOTEL_REVIEWS,
    "review_posts": REVIEW_POSTS,
    "stopwords": STOPWORDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# Tables whose rows carry costly per-row work (regex cleaning and tokenising of
# free text), worth rebalancing when their scan is narrower than the session.
CPU_HEAVY = frozenset({"hotel_reviews"})


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's fixed schema.

    Parquet splits a scan by row group. A small table stored as one row group
    would otherwise be parsed, cleaned and tokenised by a single task; with
    ``spread`` (the default for free-text tables) such a narrow scan is
    rebalanced over the session's cores. A
    scan that already has that many partitions (any large table) is left as is,
    so no exchange is added where the input is big enough to be split.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if spread is None:
        spread = name in CPU_HEAVY
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


class Tables:
    """The input tables of one data folder, loaded lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
