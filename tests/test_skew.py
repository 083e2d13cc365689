"""A user holding a third of all rating lines is never sent to one task.

The lines are made up for the test.
"""

from pyspark.sql import functions as F

from reelvox.plans import ratings as R
from reelvox.sources.tables import MOVIES, RATINGS, USERS

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_hot_user_join_is_split(spark):
    previous = {key: spark.conf.get(key, None) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        n = 60_000
        lines = (spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2).alias("user_id"),
            (F.col("id") % 400).alias("movie_id"),
            F.lit("4.0").alias("rating"), F.col("id").alias("ts"), F.lit("f").alias("file"))
            .repartition(8))
        lines = spark.createDataFrame(lines.rdd, RATINGS)
        users = spark.createDataFrame(
            spark.range(1, 5002).select("id", F.when(F.col("id") % 2 == 0, "F").otherwise("M"),
                                        F.lit(30).cast("int"), F.lit("1"), F.lit("00000")).rdd, USERS)
        joined = R.ratings_with_user_profile(lines, users)
        rows = joined.groupBy("user_id").count()
        counts = {r.user_id: r["count"] for r in rows.collect()}
        assert sum(counts.values()) == n and counts[1] == n // 3
        # The hot user's lines meet its profile through a broadcast join, without a shuffle.
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "LeftSemi" in plan and "LeftAnti" in plan
        # Aggregating analyses join per-(user, movie) sums: the hot user brings one row per movie.
        by_gender = R.rating_by_gender(lines, spark.createDataFrame(
            spark.range(400).select("id", F.lit("T"), F.lit("Drama")).rdd, MOVIES), users)
        assert by_gender.count() == 400
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
