"""Grouped aggregates used across the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_and_count(df: DataFrame, keys: Sequence[str], value: str = "rating") -> DataFrame:
    """Partial sums that can be merged later without turning into a mean of means."""
    return df.groupBy(*keys).agg(F.sum(value).alias("total"), F.count(value).alias("n"))


def merged_mean(df: DataFrame, keys: Sequence[str], mean: str = "avg_rating",
                count: str = "n_ratings") -> DataFrame:
    """Merge (total, n) partial sums per key into a weighted mean and count."""
    return (df.groupBy(*keys)
            .agg(F.sum("total").alias("_t"), F.sum("n").alias(count))
            .select(*keys, (F.col("_t") / F.col(count)).alias(mean), count))
