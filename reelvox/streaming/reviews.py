"""Streaming review jobs over a landing folder of hotel-review files.

Tokenising is stateless, so tokens are appended with the parquet file sink,
whose commit log makes a replayed batch invisible to readers. Word and
aspect-sentiment counts are running aggregates written to an update log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelvox.functions.values import has_visible_char
from reelvox.plans.reviews import review_tokens
from reelvox.sources.tables import HOTEL_REVIEWS
from reelvox.streaming.arrivals import arriving_files
from reelvox.streaming.sinks import UpdateLog

WORD_COUNT_SCHEMA = "word STRING, frequency BIGINT"
ASPECT_SENTIMENT_SCHEMA = "aspect STRING, sentiment STRING, n_opinions BIGINT"


def review_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    return arriving_files(spark, landing_dir, HOTEL_REVIEWS)


def _start(df: DataFrame, out_dir: str, mode: str, available_now: bool, sink=None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation",
                                                    os.path.join(out_dir, "checkpoint"))
    writer = writer.foreachBatch(sink) if sink is not None else (
        writer.format("parquet").option("path", os.path.join(out_dir, "result")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_review_tokens(spark: SparkSession, landing_dir: str, stopwords: DataFrame, out_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append the tokens of arriving reviews to a parquet token table, exactly once."""
    tokens = review_tokens(review_stream(spark, landing_dir), stopwords)
    return _start(tokens, out_dir, "append", available_now)


def review_tokens_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed token rows (read through the file sink's commit log)."""
    return spark.read.parquet(os.path.join(out_dir, "result")).select(
        "review_id", "word", "category", "aspect", "sentiment")


def start_word_counts(spark: SparkSession, landing_dir: str, stopwords: DataFrame, out_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running count of every word among tokens with a review id."""
    tokens = review_tokens(review_stream(spark, landing_dir), stopwords)
    counts = (tokens.filter(F.col("review_id").isNotNull()).groupBy("word")
              .agg(F.count(F.lit(1)).alias("frequency")))
    log = UpdateLog(os.path.join(out_dir, "result"), ["word"], WORD_COUNT_SCHEMA)
    return _start(counts, out_dir, "update", available_now, log.write_batch)


def word_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return UpdateLog(os.path.join(out_dir, "result"), ["word"], WORD_COUNT_SCHEMA).current(spark)


def start_aspect_sentiment_counts(spark: SparkSession, landing_dir: str, out_dir: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Running opinions per lower-cased (aspect, sentiment) over non-blank reviews."""
    reviews = review_stream(spark, landing_dir)
    counts = (reviews.filter(has_visible_char("review"))
              .filter(F.col("aspect").isNotNull() & F.col("sentiment").isNotNull())
              .groupBy(F.lower("aspect").alias("aspect"), F.lower("sentiment").alias("sentiment"))
              .agg(F.count(F.lit(1)).alias("n_opinions")))
    log = UpdateLog(os.path.join(out_dir, "result"), ["aspect", "sentiment"], ASPECT_SENTIMENT_SCHEMA)
    return _start(counts, out_dir, "update", available_now, log.write_batch)


def aspect_sentiment_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return UpdateLog(os.path.join(out_dir, "result"), ["aspect", "sentiment"],
                     ASPECT_SENTIMENT_SCHEMA).current(spark)
