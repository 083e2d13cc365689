"""Mix sources to target weights by repeating or thinning their documents.

The tokens of every source are summed, each source gets a target share, and the ratio of
target to size is its repetition rate.  A document is emitted floor(rate) times, plus once
more with the probability of the remaining fraction, drawn from a hash of its id, so that
reruns and retried tasks agree.

Null and empty texts have size 0.  Null is a source of its own, ordered last.  Rows that
repeat a doc_id share its draw.  A source without any word has target 0 and is not emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelvox.llm.common import WORD, store
from reelvox.operators.joins import salted_join

BROADCAST_BYTES = 8 << 20
ADDED = ("_size", "_source_size", "_target", "_copies")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   max_rate: float = 3) -> DataFrame:
    """Target size per source from rows of (_source, _size).

    Sources in code point order take ``weights`` in turn and share the total size by them.
    A target stops at ``max_rate`` times its source's size; the excess goes to the others by
    weight. The level L with sum(min(cap, L * weight)) = total is the largest of the levels
    found by filling the sources up in the order of cap / weight.
    """
    by_source = Window.orderBy(F.col("_source").asc_nulls_last())
    turn = (F.row_number().over(by_source) - 1) % len(weights)
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("_source").asc_nulls_last())
    before, after = (filling.rowsBetween(Window.unboundedPreceding, -1),
                     filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    left = F.sum("_source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    return (
        sizes.groupBy("_source").agg(F.sum("_size").alias("_source_size"))
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("_cap", F.col("_source_size") * F.lit(float(max_rate)))
        .withColumn("_level", left / F.sum("_weight").over(after))
        .withColumn("_target", F.least("_cap", F.max("_level").over(everything) * F.col("_weight")))
        .withColumn("_rate", F.when(F.col("_source_size") > 0, F.least(
            F.col("_target") / F.col("_source_size"), F.lit(float(max_rate)))).otherwise(0.0))
        .select("_source", "_source_size", "_target", "_rate")
    )


def _size(text: str) -> Column:
    """Number of words: splitting at the words leaves one piece more."""
    return (F.size(F.split(F.coalesce(text, F.lit("")), WORD)) - 1).cast("long")


def _draw(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def with_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_rate: float = 3,
                seed: int = 7, key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """``docs`` with its size, its source's size and target, and how often the mix takes it."""
    sized = docs.withColumn("_size", _size(text))
    targets = store(source_targets(
        docs.select(F.col(source).alias("_source"),
                    _size(text).alias("_size")),
        weights, max_rate))
    # A null source joins like any other under a key that is never null.
    name = lambda c: F.concat(F.when(F.col(c).isNull(), "0").otherwise("1"), F.coalesce(F.col(c), F.lit("")))
    keyed = targets.withColumn("_key", name("_source")).drop("_source")
    taken = keyed.agg(F.sum(F.octet_length("_key") + 64)).first()[0] or 0
    sized = sized.withColumn("_key", name(source))
    joined = (sized.join(F.broadcast(keyed), "_key") if taken <= BROADCAST_BYTES
              else salted_join(sized, keyed, "_key"))
    whole = F.floor("_rate")
    extra = (_draw(F.col(key), seed) < F.col("_rate") - whole).cast("long")
    return joined.withColumn("_copies", whole + extra).drop("_key", "_rate")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
                       *[docs[f"`{c}`"].alias(name) for c, name in ((key, "key"), (text, "text"), (source, "source"))])
    mixed = with_copies(rows, key="key", text="text", source="source", **options).where("_copies > 0")
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("_row.*")
