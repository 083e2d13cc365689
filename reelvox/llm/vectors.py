"""Approximate nearest neighbours by inner product, through a permutation index.

A bounded sample of the vectors serves as pivots.  Every vector is represented by its nearest
pivots in order, and posted in the inverted files of the first few.  A query visits the files
of its own nearest pivots, ranks what it finds by the footrule distance between the two
orders, and compares the best with the original vectors in double precision.

For order by inner product, directions are compared, with lengths brought in by one extra
coordinate that gives all vectors the same length.  Vectors that are null, zero, of another
dimension than most, or with null or non-finite components take no part.  Ties go to the
smaller vec_id; of rows that repeat a vec_id one is kept per distinct vector.

A distinct vector is indexed once, with the smallest vec_ids that hold it, so that copies
neither crowd out other vectors nor each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelvox.llm.common import store, store_table

ORDER = 64  # pivots kept of each vector's order


def valid_vectors(table: DataFrame) -> DataFrame:
    """(id, vector, length) of the rows that can take part."""
    vector = F.col("embedding").cast("array<double>")
    sized = table.select(F.col("vec_id").alias("id"), vector.alias("vector")).where(
        "id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    ).withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).where("length > 0")
    common = sized.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sized.where(F.size("vector") == (common["n"] if common else 0))


def distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """(id, ids, vector, length): every vector once, with the ``most`` smallest ids that hold it and the first of them."""
    # Ranks are cut off before the shuffle as well, so a vector with many copies fills no task.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = vectors.select("id", "vector", "length").dropDuplicates(["id", "vector"]).withColumn("place", place).where(F.col("place") <= most)
    return (first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.max("length").alias("length"))
            .select(F.col("ids")[0].alias("id"), "ids", "vector", "length"))


def _pivots(vectors: DataFrame, count: int, longest: float) -> np.ndarray:
    """A hash-ordered sample of distinct vectors, in the lengthened space."""
    rows = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(count).toPandas()
    return _lengthened(np.stack(rows["vector"].to_numpy()), longest)


def _lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled into the unit ball, with the coordinate that puts them on its surface."""
    x = x / longest
    return np.hstack([x, np.sqrt(np.maximum(0, 1 - (x ** 2).sum(1)))[:, None]])


def _orders(vectors: DataFrame, pivots: np.ndarray, longest: float | None) -> DataFrame:
    """Add each vector's nearest pivots in order; queries (no ``longest``) count by direction alone."""
    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["vector"].to_numpy())
            near = _lengthened(x, longest) @ pivots.T if longest else x @ pivots[:, :-1].T
            best = np.argsort(-near, axis=1, kind="stable")[:, :ORDER].astype(np.int16)
            yield batch.assign(order=list(best))

    return vectors.mapInPandas(order, T.StructType([*vectors.schema, T.StructField("order", T.ArrayType(T.ShortType()))]))


def _footrule(query: np.ndarray, orders: np.ndarray, pivots: int) -> np.ndarray:
    """Sum of rank differences to ``query``, up to a constant; pivots missing from an order count as its end."""
    end = len(query)
    rank = np.full(pivots, end, np.int16)
    rank[query] = np.arange(end)
    seen = rank[orders]
    return (np.abs(seen - np.arange(end, dtype=np.int16)) + seen).sum(1, dtype=np.int32)


def nearest(table: DataFrame, queries: DataFrame, k: int = 20, pivots: int = 128, postings: int = 4,
            visits: int = 32, rerank: float = 1 / 3, group: int = 20_000) -> DataFrame:
    """The ``k`` rows of ``table`` nearest to each row of ``queries``: query_id, rank, vec_id, score.

    Both have (vec_id, embedding). A vector is posted in the files of its ``postings`` nearest
    pivots, a query visits ``visits``; in each file the share ``rerank`` with the least footrule
    distance, at least 5 k rows, is compared exactly. The defaults suit vectors without
    clusters, the hardest case: clustered ones need fewer visits. Files beyond ``group`` rows
    are split, on either side. Queries that find fewer than they should visit all files.
    """
    vectors = store_table(distinct_vectors(valid_vectors(table), k + 1), "distinct-vectors")
    known = vectors.agg(F.sum(F.size("ids")), F.max("length")).first()
    total, longest = known[0], known[1] or 1.0
    spark = table.sparkSession
    result = "query_id long, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = _pivots(vectors, pivots, longest)
    files = len(points)
    posted = store_table(_orders(vectors.select("id", "ids", "vector"), points, longest), "vector-index")
    asking = valid_vectors(queries).select("id", F.array("id").alias("ids"), "vector")
    asked = store_table(_orders(asking, points, None), "vector-queries")

    def spread(rows: DataFrame, first: int) -> DataFrame:
        chosen = F.slice("order", 1, first) if first < files else F.sequence(F.lit(0), F.lit(files - 1))
        return rows.withColumn("file", F.explode(chosen.cast("array<int>")))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        """In how many parts each file's rows are dealt out: one row per pivot, small enough to broadcast."""
        return rows.groupBy("file").agg(F.ceil(F.count("*") / group).alias(name))

    def compare(key: tuple, found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, orders = np.stack(found["vector"]), np.stack(found["order"])
        ids, first = found["ids"].to_numpy(), found["id"].to_numpy()
        copied = np.array([len(held) > 1 for held in ids])
        second = np.array([held[min(1, len(held) - 1)] for held in ids])
        keep, out = max(5 * k, int(len(ids) * rerank)), []
        for query, vector, order in zip(asking["id"], asking["vector"], asking["order"]):
            pick = np.arange(len(ids))
            if len(pick) > keep:
                pick = np.argpartition(_footrule(order, orders, files), keep)[:keep]
            pick = pick[(first[pick] != query) | copied[pick]]
            score = x[pick] @ vector
            # The k best vectors by their smallest id other than the query's hold the k best ids.
            best = np.lexsort((np.where(first[pick] == query, second[pick], first[pick]), -score))[:k]
            held = np.concatenate([np.zeros(0, np.int64), *ids[pick[best]]])
            score = np.repeat(score[best], [len(i) for i in ids[pick[best]]])[held != query]
            held = held[held != query]
            best = np.lexsort((held, -score))[:k]
            out.append((np.full(len(best), query), held[best], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    def search(asking: DataFrame, visited: int) -> DataFrame:
        found, seeking = spread(posted, postings), spread(asking, visited)
        # Every part of a file meets every part of its queries once.
        group_by = ("file", "part", "query_part")
        sizes = parts(found, "parts").join(parts(seeking, "query_parts"), "file")
        deal = lambda rows, own, other, mine, theirs: (
            rows.join(F.broadcast(sizes), "file").withColumn(mine, F.pmod(F.xxhash64("id"), own))
            .withColumn(theirs, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
            .select("id", "ids", "vector", "order", *[F.col(c).alias(c) for c in group_by]).groupBy(*group_by))
        left = deal(found, "parts", "query_parts", "part", "query_part")
        right = deal(seeking, "query_parts", "parts", "query_part", "part")
        best = left.cogroup(right).applyInPandas(compare, result)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    answers = store(search(asked, visits))
    enough = answers.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1))
    short = asked.join(enough, asked["id"] == enough["query_id"], "left_anti")
    if short.isEmpty():
        return answers
    return answers.join(short, answers["query_id"] == short["id"], "left_anti").unionByName(
        search(store(short), files))
