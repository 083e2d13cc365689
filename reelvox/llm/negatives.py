"""Hard negatives for contrastive training, found by bounds from segment summaries.

A negative is hard if it scores almost like a positive: another row of the anchor's label.
Scores are inner products of whole-number vectors.

Every vector is cut into segments, and each segment's mean and deviation from it are stored.
For two vectors a segment adds the product of the means, once per component, give or take the
product of the deviations.  So coarse segments bound every score from both sides; rows that can
neither lie in the wanted range nor beat the best found there are dropped, the rest is bounded
again by finer segments, and only what is left is scored.  No result is lost.

Anchors and rows meet in blocks of bounded size, which keep their best rows only.  All anchors
meet all rows, so the work grows with the product of both.

Rows with a null id, label or vector, with null components or of another dimension than most
take no part; of rows that repeat an id the greatest counts.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelvox.llm.common import store_table

FINE, MERGED = 4, 4  # components of a fine segment, fine segments of a coarse one
BLOCK = 16_384
TOGETHER = 32  # anchors whose coarse bounds are held at once
SUMMARY = "id long, label int, vector array<int>, means array<double>, spreads array<double>"


def summarise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means of the fine segments, and the lengths of the deviations from them."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % (FINE * MERGED))))
    parts = padded.reshape(len(vectors), -1, FINE)
    means = parts.mean(2)
    return means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(2))


def _merge(means: np.ndarray, spreads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The summary of coarse segments from that of fine ones."""
    means, spreads = (x.reshape(len(x), -1, MERGED) for x in (means, spreads))
    coarse = means.mean(2)
    return coarse, np.sqrt((spreads ** 2).sum(2) + FINE * ((means - coarse[:, :, None]) ** 2).sum(2))


class Block:
    """Rows that anchors are compared with."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.stack(rows["vector"].to_numpy()).astype(float)
        self.fine = np.stack(rows["means"].to_numpy()), np.stack(rows["spreads"].to_numpy())
        self.coarse = _merge(*self.fine)

    def bounds(self, of: "Block") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each row of another block, the least and the largest score that each row here can have."""
        for at in range(0, len(of.ids), TOGETHER):
            middle = FINE * MERGED * of.coarse[0][at:at + TOGETHER] @ self.coarse[0].T
            reach = of.coarse[1][at:at + TOGETHER] @ self.coarse[1].T + 0.5  # scores are whole numbers
            yield from zip(middle - reach, middle + reach)

    def best(self, of: "Block", nth: int, rows: np.ndarray, lower: np.ndarray, upper: np.ndarray, low: float, high: float,
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best of ``rows`` whose scores lie between ``low`` and ``high``."""
        def possible(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            sure = lower[(lower >= low) & (upper <= high)]
            least = np.partition(sure, -k)[-k] if len(sure) >= k else low
            return (upper >= max(low, least)) & (lower <= high)

        rows = rows[possible(lower[rows], upper[rows])]
        middle = FINE * self.fine[0][rows] @ of.fine[0][nth]
        reach = self.fine[1][rows] @ of.fine[1][nth] + 0.5
        rows = rows[possible(middle - reach, middle + reach)]
        score = self.vectors[rows] @ of.vectors[nth]
        inside = (score >= low) & (score <= high)
        rows, score = rows[inside], score[inside]
        order = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows[order]], score[order].astype(np.int64)


def whole_vectors(table: DataFrame) -> DataFrame:
    """(id, label, vector) with the rows that can take part, from columns of these names."""
    usable = table.where("id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    single = usable.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    sizes = single.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return single.where(F.size("vector") == (sizes["n"] if sizes else 0))


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], compare, result: str, same: bool) -> DataFrame:
    """``compare`` every block of anchors with every block of rows, or of rows with their label alone."""
    anchor_blocks, row_blocks = (n // BLOCK + 1 for n in sizes)
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    label = F.col("label") if same else F.lit(0)
    deal = lambda df, anchor_block, row_block: df.withColumn("a", anchor_block).withColumn("b", row_block).withColumn(
        "c", label).groupBy("a", "b", "c")
    return deal(anchors, own(anchor_blocks), every(row_blocks)).cogroup(
        deal(rows, every(anchor_blocks), own(row_blocks))).applyInPandas(compare, result)


def _first(df: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
         most: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``table`` has (id, label, vector), the vectors in whole numbers. An anchor's positives are
    its best rows of the same label; their negatives score from ``least`` to ``most`` per cent
    of the positive.
    """
    def add_summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                means, spreads = summarise(np.stack(batch["vector"].to_numpy()))
                yield batch.assign(means=list(means), spreads=list(spreads))

    rows = store_table(whole_vectors(table).mapInPandas(add_summary, SUMMARY), "segment-summaries")
    anchors = rows.where(is_anchor)
    sizes = anchors.count(), rows.count()

    def find_positives(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(found):
            of, block = Block(asking), Block(found)
            for nth, (lower, upper) in enumerate(block.bounds(of)):
                others = np.flatnonzero(block.ids != of.ids[nth])
                ids, scores = block.best(of, nth, others, lower, upper, -np.inf, np.inf, positives)
                out += zip([of.ids[nth]] * len(ids), ids, scores)
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    def find_negatives(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(found):
            of, block = Block(asking), Block(found)
            for nth, (lower, upper) in enumerate(block.bounds(of)):
                others = np.flatnonzero(block.labels != of.labels[nth])
                for positive, score in asking["positives"].iat[nth]:
                    low, high = -(-least * score // 100), most * score // 100
                    ids, scores = block.best(of, nth, others, lower, upper, low, high, negatives)
                    out += [(of.ids[nth], positive, score, i, s) for i, s in zip(ids, scores)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    near = _first(_meet(anchors, rows, sizes, find_positives, "anchor_id long, positive_id long, positive_score long", True),
                  ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.array("positive_id", "positive_score")).alias("positives"))
    asking = store_table(anchors.join(near, anchors["id"] == near["anchor_id"]).drop("anchor_id"), "positives")
    found = _meet(asking, rows, sizes, find_negatives,
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", False)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
