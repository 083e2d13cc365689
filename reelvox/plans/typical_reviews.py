"""The reviews that best sum up what is said about each aspect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelvox.operators.joins import salted_join
from reelvox.operators.ranking import top_k_per_group
from reelvox.session import shared_dir


def review_vectors(tokens: DataFrame) -> DataFrame:
    """(review_id, word, share, n_words): each review's distinct words, rare ones weighing more, scaled to length 1.

    Reviews that hold only words found in every review are left out.
    """
    words = tokens.filter(F.col("review_id").isNotNull()).select("review_id", "word").distinct()
    total = words.select(F.count_distinct("review_id")).scalar()
    weights = words.groupBy("word").agg(F.log(total / F.count(F.lit(1))).alias("weight"))
    review = Window.partitionBy("review_id")
    return (salted_join(words, weights, "word", salt=F.xxhash64("review_id"))
            .withColumn("n_words", F.count(F.lit(1)).over(review))
            .withColumn("length", F.sqrt(F.sum(F.col("weight") ** 2).over(review)))
            .filter((F.col("length") > 0) & (F.col("weight") > 0))
            .select("review_id", "word", (F.col("weight") / F.col("length")).alias("share"), "n_words"))


def typical_reviews_per_aspect(reviews: DataFrame, tokens: DataFrame, k: int = 3, most_words: int = 30) -> DataFrame:
    """Per aspect and polar sentiment, the ``k`` reviews closest to what all its reviews say together.

    Closeness is the cosine between a review's vector and the sum over its
    group. Only reviews of at most ``most_words`` distinct words are ranked, as they can be quoted.
    """
    shared_dir(reviews.sparkSession)
    group = ["aspect", "sentiment"]
    members = (tokens.select("review_id", *[F.lower(c).alias(c) for c in group]).distinct()
               .filter(F.col("aspect").isNotNull() & F.col("sentiment").isin("positive", "negative")))
    said = (review_vectors(tokens).join(members, "review_id")
            .select("review_id", F.struct(*group, "word").alias("term"), "share", "n_words").checkpoint())
    sums = said.groupBy("term").agg(F.sum("share").alias("total")).checkpoint()
    lengths = sums.groupBy(*[F.col(f"term.{c}").alias(c) for c in group]).agg(F.sqrt(F.sum(F.col("total") ** 2)).alias("length"))
    close = (salted_join(said.filter(F.col("n_words") <= most_words), sums, "term", salt=F.xxhash64("review_id"))
             .groupBy(*[F.col(f"term.{c}").alias(c) for c in group], "review_id")
             .agg(F.sum(F.col("share") * F.col("total")).alias("product")))
    scored = close.join(lengths, group).withColumn("score", F.round(F.col("product") / F.col("length"), 6))
    best = top_k_per_group(scored, group, [F.col("score").desc(), F.col("review_id").asc()], k, rank="review_rank").checkpoint()
    texts = (reviews.join(best.select("review_id").distinct(), "review_id", "left_semi")
             .groupBy("review_id").agg(F.max("review").alias("review")))
    return best.join(texts, "review_id").select(*group, "review_rank", "review_id", "review", "score")
