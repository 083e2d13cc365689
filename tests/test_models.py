"""Models checked against brute force, exact round trips or their held-out acceptance bars."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelvox.operators.joins import salted_join
from reelvox.plans.ratings import valid_ratings


def _bias_brute_force(lines: pd.DataFrame, reg: float = 10.0):
    mu = lines.rating.mean()
    users = lines.user_id.astype("category")
    movies = lines.movie_id.astype("category")
    uc, mc = users.cat.codes.to_numpy(), movies.cat.codes.to_numpy()
    nu, nm = np.bincount(uc).astype(float), np.bincount(mc).astype(float)
    r = lines.rating.to_numpy()
    bu, bm = np.zeros(len(nu)), np.zeros(len(nm))
    for _ in range(5000):
        bu = np.bincount(uc, r - mu - bm[mc], minlength=len(nu)) / (reg + nu)
        new = np.bincount(mc, r - mu - bu[uc], minlength=len(nm)) / (reg + nm)
        if np.abs(new - bm).max() < 1e-13:
            bm = new
            break
        bm = new
    expected = {("user", int(u)): (bu[i], nu[i]) for i, u in enumerate(users.cat.categories)}
    expected.update({("movie", int(m)): (bm[i], nm[i]) for i, m in enumerate(movies.cat.categories)})
    return expected


def test_one_hot_movie_is_spread_over_tasks(spark):
    # One movie has all ratings; its rows must not meet in one task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tags = spark.createDataFrame([(1, "Drama")], "movie_id long, genre string")
        ratings = spark.range(3200).selectExpr("id user_id", "1L movie_id")
        spread = salted_join(ratings, tags, "movie_id", salt=F.xxhash64("user_id"))
        per_task = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(per_task) == 3200 and max(per_task) < 3200 / 2
