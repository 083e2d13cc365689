"""Weekly opinions per aspect, followed as notices of posted reviews arrive.

The landing folder receives one parquet file per delivery (the ``review_posts``
schema), in ascending name order. The opinions themselves are a static table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelvox.functions.values import utc_date
from reelvox.plans.reviews import opinions_per_review
from reelvox.sources.tables import REVIEW_POSTS
from reelvox.streaming.arrivals import arriving_files

WEEK_S = 7 * 86_400
COUNTED_SCHEMA = "review_id BIGINT, week DATE, batch BIGINT"
WEEKLY_SCHEMA = "week DATE, aspect STRING, n_opinions BIGINT, n_positive BIGINT, n_negative BIGINT"


def _final(week: str, mark: Column) -> Column:
    """Whether a week ended so long before ``mark`` that every further notice for it comes too late."""
    return (F.unix_date(week).cast("long") + 7) * 86_400 <= mark - WEEK_S


def _weekly(counted: DataFrame, reviews: DataFrame) -> DataFrame:
    return (counted.select("review_id", "week").join(opinions_per_review(reviews), "review_id").groupBy("week", "aspect")
            .agg(*[F.sum(c).alias(c) for c in ("n_opinions", "n_positive", "n_negative")]))


def start_weekly_aspect_sentiment(spark: SparkSession, landing_dir: str, reviews: DataFrame, out_dir: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Count each posted review's opinions in the week of its first notice, with one week of allowed lateness.

    A notice is late if its week ended a week or more before the latest posting
    time of all files before its own. Late notices and those without a time are
    ignored. Of a review's other notices the earliest file's count, there the first
    in time; later ones, such as those for edited reviews, change nothing.

    ``counted/batch=<id>`` and ``mark/batch=<id>`` hold the reviews that batch
    ``id`` added and the latest time after it, both made from the batch and those
    before it. So a batch that is repeated after a stop rewrites the same folders.
    A week that can no longer change is written to ``closed/batch=<id>`` once.
    """
    posts = arriving_files(spark, landing_dir, REVIEW_POSTS).filter(F.col("posted_at").isNotNull())
    path = lambda part, batch_id: os.path.join(out_dir, part, f"batch={batch_id}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        mark = F.lit(None).cast("bigint")
        if batch_id:
            mark = F.lit(spark.read.parquet(path("mark", batch_id - 1)).first()["mark"]).cast("bigint")
        earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
        marks = batch.groupBy("file").agg(F.max("posted_at").alias("latest")).select(
            "file", F.greatest(mark, F.max("latest").over(earlier)).alias("before"))
        week = F.date_sub(F.next_day(utc_date("posted_at"), "Mon"), 7)
        in_time = (batch.withColumn("week", week).join(marks, "file")
                   .filter(~F.coalesce(_final("week", F.col("before")), F.lit(False))))
        first = in_time.groupBy("review_id").agg(F.min(F.struct("file", "posted_at", "week")).alias("first"))
        new = first.select("review_id", "first.week")
        if batch_id:
            counted = spark.read.schema(COUNTED_SCHEMA).parquet(os.path.join(out_dir, "counted"))
            new = new.join(counted.filter(F.col("batch") < batch_id), "review_id", "left_anti")
        new.write.mode("overwrite").parquet(path("counted", batch_id))
        batch.agg(F.greatest(mark, F.max("posted_at")).alias("mark")).write.mode("overwrite").parquet(path("mark", batch_id))
        now = F.lit(spark.read.parquet(path("mark", batch_id)).first()["mark"]).cast("bigint")
        counted = spark.read.schema(COUNTED_SCHEMA).parquet(os.path.join(out_dir, "counted"))
        closing = counted.filter((F.col("batch") <= batch_id) & _final("week", now) & ~F.coalesce(_final("week", mark), F.lit(False)))
        _weekly(closing, reviews).write.mode("overwrite").parquet(path("closed", batch_id))

    writer = (posts.writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def closed_weeks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The weeks that can no longer change, as they were written."""
    return spark.read.schema(WEEKLY_SCHEMA).parquet(os.path.join(out_dir, "closed", "batch=*"))


def weekly_aspect_sentiment_table(spark: SparkSession, out_dir: str, reviews: DataFrame) -> DataFrame:
    """All weeks as of the latest notices: the closed ones, and those still open as they stand."""
    counted = spark.read.schema(COUNTED_SCHEMA).parquet(os.path.join(out_dir, "counted"))
    mark = spark.read.parquet(os.path.join(out_dir, "mark")).select(F.max("mark")).scalar()
    return closed_weeks(spark, out_dir).unionByName(
        _weekly(counted.filter(~F.coalesce(_final("week", mark), F.lit(False))), reviews))
