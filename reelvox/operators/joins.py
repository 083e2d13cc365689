"""Joins with a bounded side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The stop-word list is a fixed, hand-kept list of a few hundred entries at
# most; it is broadcast so that tokens are never shuffled by word.


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, word: str = "word") -> DataFrame:
    """Drop tokens equal to any stop-word entry exactly (a broadcast anti-join).

    Entries are used as written: no trimming or case folding, so phrases and
    padded entries never match a single word. Repeated entries change nothing.
    """
    stop = stopwords.select(F.col("word").alias("_stop")).distinct()
    return tokens.join(F.broadcast(stop), F.col(word) == F.col("_stop"), "left_anti")


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                salts: int = 32, salt: Column | None = None) -> DataFrame:
    """Join a large table to a small per-key table so that no key's rows meet in one task.

    Each row of ``big`` gets a salt from its position (row id modulo
    ``salts``), so even identical copies spread. Where ``big`` comes out of a
    shuffle, positions change when a task is repeated: pass a whole number made
    from its columns as ``salt``. Then ``small`` is replicated once
    per salt. The join on (key, salt) then splits one hot key over ``salts``
    tasks, at the cost of ``salts`` copies of the small side.
    """
    salted = big.withColumn("_salt", F.pmod(F.monotonically_increasing_id() if salt is None else salt, F.lit(salts)))
    replicated = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
